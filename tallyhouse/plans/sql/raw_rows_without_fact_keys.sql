-- Raw rows the fact load cannot use, with the first missing key.
SELECT transaction_id,
  CASE WHEN customer_id IS NULL THEN 'no customer'
       WHEN product_id IS NULL THEN 'no product'
       ELSE 'no payment method' END AS problem
FROM raw_txn
WHERE customer_id IS NULL OR product_id IS NULL OR payment_method IS NULL
