-- The payment dimension plus new payment names, numbered after the largest id in
-- byte order of the names.
SELECT payment_method_id, payment_method FROM dim_payment_method
UNION ALL
SELECT (SELECT coalesce(max(payment_method_id), 0) FROM dim_payment_method)
         + row_number() OVER (ORDER BY payment_method) AS payment_method_id,
       payment_method
FROM (
  SELECT DISTINCT payment_method FROM raw_txn
  WHERE payment_method IS NOT NULL
    AND payment_method NOT IN (SELECT payment_method FROM dim_payment_method WHERE payment_method IS NOT NULL)
)
