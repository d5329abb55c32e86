-- Revenue over transactions for all facts.
SELECT CAST(sum(purchase_amount) AS DOUBLE) AS revenue, count(*) AS transactions,
  CASE WHEN count(*) > 0 THEN CAST(sum(purchase_amount) AS DOUBLE) / count(*) END AS average_order_value
FROM fact_sales
