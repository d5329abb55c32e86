-- Facts whose raw row is gone or differs, with the differing columns.
WITH j AS (
  SELECT f.transaction_id, r.transaction_id IS NOT NULL AS in_raw,
    f.transaction_id IN (SELECT transaction_id FROM rejected_txn WHERE transaction_id IS NOT NULL) AS rejected,
    concat_ws(',',
      CASE WHEN f.customer_id IS DISTINCT FROM r.customer_id THEN 'customer_id' END,
      CASE WHEN f.product_id IS DISTINCT FROM r.product_id THEN 'product_id' END,
      CASE WHEN f.purchase_date IS DISTINCT FROM r.purchase_date THEN 'purchase_date' END,
      CASE WHEN f.purchase_hour IS DISTINCT FROM r.purchase_hour THEN 'purchase_hour' END,
      CASE WHEN f.original_price IS DISTINCT FROM r.original_price THEN 'original_price' END,
      CASE WHEN f.discount_pct IS DISTINCT FROM r.discount_pct THEN 'discount_pct' END,
      CASE WHEN f.final_price IS DISTINCT FROM r.final_price THEN 'final_price' END,
      CASE WHEN f.quantity IS DISTINCT FROM r.quantity THEN 'quantity' END,
      CASE WHEN f.purchase_amount IS DISTINCT FROM r.purchase_amount THEN 'purchase_amount' END,
      CASE WHEN f.is_weekend IS DISTINCT FROM r.is_weekend THEN 'is_weekend' END,
      CASE WHEN f.is_black_friday IS DISTINCT FROM r.is_black_friday THEN 'is_black_friday' END) AS changed
  FROM fact_sales f LEFT JOIN raw_txn r ON f.transaction_id = r.transaction_id
)
SELECT transaction_id,
  CASE WHEN rejected THEN 'rejected' WHEN NOT in_raw THEN 'missing' ELSE 'changed' END AS status,
  CASE WHEN NOT rejected AND in_raw THEN changed END AS changed
FROM j
WHERE NOT in_raw OR changed <> ''
