-- Revenue and transactions per customer segment, ranked by revenue.
WITH t AS (
  SELECT c.customer_segment, sum(f.purchase_amount) AS exact_revenue, count(*) AS transactions
  FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id
  GROUP BY 1
)
SELECT customer_segment, CAST(exact_revenue AS DOUBLE) AS revenue, transactions,
  CAST(row_number() OVER (ORDER BY exact_revenue DESC NULLS LAST, customer_segment ASC NULLS LAST) AS INTEGER) AS revenue_rank
FROM t
