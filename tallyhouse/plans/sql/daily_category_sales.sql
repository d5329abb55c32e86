-- Per UTC day and product category (the dimension's): revenue, mean sale,
-- transactions and distinct customers.
SELECT CAST(timezone('UTC', f.purchase_date) AS DATE) AS purchase_date, d.product_category,
  CAST(sum(f.purchase_amount) AS DOUBLE) AS total_amount,
  CAST(sum(f.purchase_amount) AS DOUBLE) / count(f.purchase_amount) AS mean_amount,
  count(*) AS transaction_count, count(DISTINCT f.customer_id) AS unique_customers
FROM fact_sales f JOIN dim_product d ON f.product_id = d.product_id
GROUP BY 1, 2
