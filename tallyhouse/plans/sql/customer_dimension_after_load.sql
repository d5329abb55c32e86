-- The customer dimension plus customers new in raw, attributes from their raw row
-- with the smallest transaction id.
SELECT customer_id, age_group, gender, city, customer_segment FROM dim_customer
UNION ALL
SELECT customer_id, age_group, gender, city, customer_segment FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY transaction_id) AS rn
  FROM raw_txn
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)
) WHERE rn = 1
