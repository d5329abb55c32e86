-- Duplicate and missing keys of the warehouse tables; payment names may be missing.
WITH keyed AS (
  SELECT 'raw_txn' AS table_name, 'transaction_id' AS key_column, transaction_id::VARCHAR AS key_value FROM raw_txn
  UNION ALL SELECT 'rejected_txn', 'transaction_id', transaction_id::VARCHAR FROM rejected_txn
  UNION ALL SELECT 'dim_customer', 'customer_id', customer_id::VARCHAR FROM dim_customer
  UNION ALL SELECT 'dim_product', 'product_id', product_id::VARCHAR FROM dim_product
  UNION ALL SELECT 'dim_payment_method', 'payment_method_id', payment_method_id::VARCHAR FROM dim_payment_method
  UNION ALL SELECT 'dim_payment_method', 'payment_method', payment_method::VARCHAR FROM dim_payment_method
  UNION ALL SELECT 'fact_sales', 'transaction_id', transaction_id::VARCHAR FROM fact_sales
), not_null AS (
  SELECT * FROM keyed WHERE key_column <> 'payment_method'
  UNION ALL SELECT 'fact_sales', 'customer_id', customer_id::VARCHAR FROM fact_sales
  UNION ALL SELECT 'fact_sales', 'product_id', product_id::VARCHAR FROM fact_sales
  UNION ALL SELECT 'fact_sales', 'payment_method_id', payment_method_id::VARCHAR FROM fact_sales
)
SELECT table_name, key_column, key_value, 'duplicate' AS problem, count(*) AS rows
FROM keyed WHERE key_value IS NOT NULL
GROUP BY table_name, key_column, key_value HAVING count(*) > 1
UNION ALL
SELECT table_name, key_column, NULL AS key_value, 'null' AS problem, count(*) AS rows
FROM not_null WHERE key_value IS NULL
GROUP BY table_name, key_column
