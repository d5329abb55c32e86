-- Revenue per product category (the dimension's).
SELECT d.product_category, CAST(sum(f.purchase_amount) AS DOUBLE) AS revenue
FROM fact_sales f JOIN dim_product d ON f.product_id = d.product_id
GROUP BY 1
