-- Units, revenue and transactions per discount class.
SELECT CASE WHEN discount_pct > 0 THEN 'DISCOUNT' ELSE 'NO_DISCOUNT' END AS discount_type,
  CAST(round(coalesce(sum(quantity), 0)) AS BIGINT) AS total_quantity,
  CAST(sum(purchase_amount) AS DOUBLE) AS total_amount, count(*) AS transaction_count
FROM fact_sales GROUP BY 1
