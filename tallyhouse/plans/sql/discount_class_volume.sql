-- Transaction share, units per transaction and uplift over undiscounted sales.
WITH t AS (
  SELECT CASE WHEN discount_pct > 0 THEN 'DISCOUNT' ELSE 'NO_DISCOUNT' END AS discount_type,
    count(*) AS transactions, CAST(sum(quantity) AS DOUBLE) / count(*) AS units_per_transaction
  FROM fact_sales GROUP BY 1
), b AS (SELECT max(units_per_transaction) AS base FROM t WHERE discount_type = 'NO_DISCOUNT')
SELECT discount_type, transactions,
  CAST(transactions AS DOUBLE) / sum(transactions) OVER () AS transaction_share,
  units_per_transaction,
  CASE WHEN discount_type = 'NO_DISCOUNT' THEN 0.0
       WHEN b.base IS NULL OR b.base = 0 THEN NULL
       ELSE units_per_transaction / b.base - 1 END AS uplift_vs_no_discount
FROM t, b
