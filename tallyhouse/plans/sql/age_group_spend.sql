-- Total spend, distinct customers and spend per customer by age group.
SELECT c.age_group, CAST(sum(f.purchase_amount) AS DOUBLE) AS total_spend,
  count(DISTINCT f.customer_id) AS customers,
  CAST(sum(f.purchase_amount) AS DOUBLE) / count(DISTINCT f.customer_id) AS spend_per_customer
FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY 1
