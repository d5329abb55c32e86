-- Raw rows whose product category differs from the product dimension's.
SELECT r.transaction_id, r.product_id, r.product_category AS raw_category, d.product_category AS dim_category
FROM raw_txn r JOIN dim_product d ON r.product_id = d.product_id
WHERE r.product_category IS DISTINCT FROM d.product_category
