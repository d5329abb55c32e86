-- Two inserts into the daily category sales mart (facts before 2025-12-01 UTC, then
-- all facts), keeping per key the row of the newest insert.
WITH f AS (
  SELECT CAST(timezone('UTC', f.purchase_date) AS DATE) AS purchase_date, d.product_category,
    f.customer_id, f.purchase_amount
  FROM fact_sales f JOIN dim_product d ON f.product_id = d.product_id
), inserts AS (
  SELECT purchase_date, product_category, CAST(sum(purchase_amount) AS DOUBLE) AS total_amount,
    CAST(sum(purchase_amount) AS DOUBLE) / count(purchase_amount) AS mean_amount,
    count(*) AS transaction_count, count(DISTINCT customer_id) AS unique_customers, 1::BIGINT AS insert_seq
  FROM f WHERE purchase_date < DATE '2025-12-01' GROUP BY 1, 2
  UNION ALL
  SELECT purchase_date, product_category, CAST(sum(purchase_amount) AS DOUBLE),
    CAST(sum(purchase_amount) AS DOUBLE) / count(purchase_amount),
    count(*), count(DISTINCT customer_id), 2::BIGINT
  FROM f GROUP BY 1, 2
)
SELECT purchase_date, product_category, total_amount, mean_amount, transaction_count, unique_customers, insert_seq
FROM (SELECT *, row_number() OVER (PARTITION BY purchase_date, product_category ORDER BY insert_seq DESC) AS rn FROM inserts)
WHERE rn = 1
