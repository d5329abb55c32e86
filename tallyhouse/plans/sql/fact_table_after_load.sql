-- The fact table plus raw transactions not yet loaded, payment name swapped for its
-- id (names new in raw get ids as the payment dimension load gives them).
WITH pay AS (
  SELECT payment_method_id, payment_method FROM dim_payment_method
  UNION ALL
  SELECT (SELECT coalesce(max(payment_method_id), 0) FROM dim_payment_method)
           + row_number() OVER (ORDER BY payment_method), payment_method
  FROM (
    SELECT DISTINCT payment_method FROM raw_txn
    WHERE payment_method IS NOT NULL
      AND payment_method NOT IN (SELECT payment_method FROM dim_payment_method WHERE payment_method IS NOT NULL)
  )
)
SELECT transaction_id, customer_id, product_id, payment_method_id, purchase_date, purchase_hour,
  original_price, discount_pct, final_price, quantity, purchase_amount, is_weekend, is_black_friday
FROM fact_sales
UNION ALL
SELECT r.transaction_id, r.customer_id, r.product_id, p.payment_method_id, r.purchase_date, r.purchase_hour,
  r.original_price, r.discount_pct, r.final_price, r.quantity, r.purchase_amount, r.is_weekend, r.is_black_friday
FROM raw_txn r JOIN pay p ON r.payment_method = p.payment_method
WHERE r.transaction_id NOT IN (SELECT transaction_id FROM fact_sales WHERE transaction_id IS NOT NULL)
