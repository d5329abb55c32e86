-- Facts and the foreign keys that match no dimension row (a NULL key never matches).
SELECT transaction_id, 'customer' AS missing FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id = f.customer_id)
UNION ALL
SELECT transaction_id, 'product' FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_id = f.product_id)
UNION ALL
SELECT transaction_id, 'payment_method' FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM dim_payment_method d WHERE d.payment_method_id = f.payment_method_id)
