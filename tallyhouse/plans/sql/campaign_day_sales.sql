-- Revenue, transactions, order value and revenue per active day by campaign flag.
SELECT is_black_friday, CAST(sum(purchase_amount) AS DOUBLE) AS revenue, count(*) AS transactions,
  CAST(sum(purchase_amount) AS DOUBLE) / count(*) AS average_order_value,
  count(DISTINCT CAST(timezone('UTC', purchase_date) AS DATE)) AS active_days,
  CAST(sum(purchase_amount) AS DOUBLE) / count(DISTINCT CAST(timezone('UTC', purchase_date) AS DATE)) AS revenue_per_active_day
FROM fact_sales GROUP BY 1
