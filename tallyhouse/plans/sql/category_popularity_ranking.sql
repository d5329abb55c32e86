-- Transactions and units per category, ranked by transactions, units, then name.
WITH t AS (
  SELECT d.product_category, count(*) AS transactions, coalesce(sum(f.quantity), 0) AS exact_units
  FROM fact_sales f JOIN dim_product d ON f.product_id = d.product_id
  GROUP BY 1
)
SELECT product_category, transactions, CAST(exact_units AS DOUBLE) AS units,
  CAST(row_number() OVER (ORDER BY transactions DESC, exact_units DESC, product_category ASC NULLS LAST) AS INTEGER) AS popularity_rank
FROM t
