-- Revenue and transactions per UTC day.
SELECT CAST(timezone('UTC', purchase_date) AS DATE) AS purchase_day,
  CAST(sum(purchase_amount) AS DOUBLE) AS revenue, count(*) AS transactions
FROM fact_sales GROUP BY 1
