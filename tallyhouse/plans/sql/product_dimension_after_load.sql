-- The product dimension plus products new in raw, category from their raw row with
-- the smallest transaction id.
SELECT product_id, product_category FROM dim_product
UNION ALL
SELECT product_id, product_category FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY transaction_id) AS rn
  FROM raw_txn
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)
) WHERE rn = 1
