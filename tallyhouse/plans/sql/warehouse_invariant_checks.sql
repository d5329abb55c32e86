-- Offending rows per warehouse invariant.
WITH c AS (
  SELECT 'raw_rejected_overlap' AS check_name,
    (SELECT count(*) FROM raw_txn WHERE transaction_id IN (SELECT transaction_id FROM rejected_txn)) AS offending
  UNION ALL SELECT 'fact_orphans',
    (SELECT count(*) FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id = f.customer_id))
    + (SELECT count(*) FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_id = f.product_id))
    + (SELECT count(*) FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_payment_method d WHERE d.payment_method_id = f.payment_method_id))
  UNION ALL SELECT 'key_violations', (
    SELECT count(*) FROM (
      SELECT transaction_id FROM raw_txn WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
      UNION ALL SELECT transaction_id FROM rejected_txn WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
      UNION ALL SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
      UNION ALL SELECT product_id FROM dim_product WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
      UNION ALL SELECT payment_method_id::VARCHAR FROM dim_payment_method WHERE payment_method_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
      UNION ALL SELECT payment_method FROM dim_payment_method WHERE payment_method IS NOT NULL GROUP BY 1 HAVING count(*) > 1
      UNION ALL SELECT transaction_id FROM fact_sales WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
    ))
    + (SELECT count(*) FROM (
      SELECT 1 FROM raw_txn HAVING count(*) FILTER (WHERE transaction_id IS NULL) > 0
      UNION ALL SELECT 1 FROM rejected_txn HAVING count(*) FILTER (WHERE transaction_id IS NULL) > 0
      UNION ALL SELECT 1 FROM dim_customer HAVING count(*) FILTER (WHERE customer_id IS NULL) > 0
      UNION ALL SELECT 1 FROM dim_product HAVING count(*) FILTER (WHERE product_id IS NULL) > 0
      UNION ALL SELECT 1 FROM dim_payment_method HAVING count(*) FILTER (WHERE payment_method_id IS NULL) > 0
      UNION ALL SELECT 1 FROM fact_sales HAVING count(*) FILTER (WHERE transaction_id IS NULL) > 0
      UNION ALL SELECT 1 FROM fact_sales HAVING count(*) FILTER (WHERE customer_id IS NULL) > 0
      UNION ALL SELECT 1 FROM fact_sales HAVING count(*) FILTER (WHERE product_id IS NULL) > 0
      UNION ALL SELECT 1 FROM fact_sales HAVING count(*) FILTER (WHERE payment_method_id IS NULL) > 0
    ))
  UNION ALL SELECT 'mart_revenue',
    (SELECT count(*) FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_id = f.product_id))
  UNION ALL SELECT 'raw_not_loaded',
    (SELECT count(*) FROM raw_txn r
     WHERE r.payment_method IN (SELECT payment_method FROM dim_payment_method)
       AND r.transaction_id NOT IN (SELECT transaction_id FROM fact_sales))
)
SELECT check_name, offending, offending = 0 AS passed FROM c
