-- First validity rule each coerced CSV line breaks.
WITH lines AS (
  SELECT object_key, line_no, transaction_id, customer_id, age_group, gender, city, customer_segment,
    product_id, product_category, payment_method, purchase_date, purchase_hour,
    original_price AS t_original_price, discount_pct AS t_discount_pct, final_price AS t_final_price,
    quantity AS t_quantity, purchase_amount AS t_purchase_amount, is_weekend AS t_is_weekend,
    is_black_friday AS t_is_black_friday
  FROM drop_rows WHERE suffix(object_key, '.csv')
), typed AS (
  SELECT object_key, line_no,
    nullif(transaction_id, '') AS transaction_id, nullif(customer_id, '') AS customer_id,
    nullif(age_group, '') AS age_group, nullif(gender, '') AS gender, nullif(city, '') AS city,
    nullif(customer_segment, '') AS customer_segment, nullif(product_id, '') AS product_id,
    nullif(product_category, '') AS product_category,
    TRY_CAST(nullif(t_original_price, '') AS DECIMAL(18,4)) AS original_price,
    TRY_CAST(nullif(t_discount_pct, '') AS DECIMAL(18,4)) AS discount_pct,
    TRY_CAST(nullif(t_final_price, '') AS DECIMAL(18,4)) AS final_price,
    TRY_CAST(nullif(t_quantity, '') AS DECIMAL(18,4)) AS quantity,
    TRY_CAST(nullif(t_purchase_amount, '') AS DECIMAL(18,4)) AS purchase_amount,
    nullif(payment_method, '') AS payment_method,
    COALESCE(
      timezone('UTC', TRY_STRPTIME(purchase_date, '%Y-%m-%d')),
      timezone('UTC', TRY_STRPTIME(purchase_date, '%Y-%m-%d %H:%M:%S')),
      TRY_STRPTIME(purchase_date, '%Y-%m-%dT%H:%M:%S%z')::TIMESTAMPTZ
    ) AS purchase_date,
    TRY_CAST(nullif(purchase_hour, '') AS INTEGER) AS purchase_hour,
    TRY_CAST(nullif(t_is_weekend, '') AS DECIMAL(18,4)) AS is_weekend,
    TRY_CAST(nullif(t_is_black_friday, '') AS DECIMAL(18,4)) AS is_black_friday,
    t_original_price, t_discount_pct, t_final_price, t_quantity, t_purchase_amount, t_is_weekend,
    t_is_black_friday
  FROM lines
), normalized AS (
  SELECT object_key, line_no, transaction_id, customer_id, age_group, gender, city, customer_segment,
    product_id, product_category, original_price, discount_pct, final_price, quantity, purchase_amount,
    payment_method, purchase_date, purchase_hour, is_weekend, is_black_friday
  FROM typed
  WHERE transaction_id IS NOT NULL AND payment_method IS NOT NULL
    AND purchase_date IS NOT NULL AND purchase_hour IS NOT NULL
    AND (nullif(t_original_price, '') IS NULL OR original_price IS NOT NULL)
    AND (nullif(t_discount_pct, '') IS NULL OR discount_pct IS NOT NULL)
    AND (nullif(t_final_price, '') IS NULL OR final_price IS NOT NULL)
    AND (nullif(t_quantity, '') IS NULL OR quantity IS NOT NULL)
    AND (nullif(t_purchase_amount, '') IS NULL OR purchase_amount IS NOT NULL)
    AND (nullif(t_is_weekend, '') IS NULL OR is_weekend IS NOT NULL)
    AND (nullif(t_is_black_friday, '') IS NULL OR is_black_friday IS NOT NULL)
), reasoned AS (
  SELECT object_key, line_no, transaction_id, CASE
    WHEN purchase_hour NOT BETWEEN 0 AND 23 THEN 'Invalid purchase hour'
    WHEN discount_pct IS NULL OR discount_pct NOT BETWEEN 0 AND 100 THEN 'Invalid discount percentage'
    WHEN quantity <= 0 THEN 'Invalid quantity'
    WHEN original_price <= 0 THEN 'Invalid original price'
    WHEN final_price <= 0 THEN 'Invalid final price'
    WHEN purchase_amount IS NULL OR final_price IS NULL OR quantity IS NULL
      OR abs(purchase_amount - final_price * quantity) > 0.01 THEN 'Purchase amount mismatch'
    WHEN is_weekend IS NULL OR is_weekend NOT IN (0, 1) THEN 'Invalid weekend flag'
    WHEN is_black_friday IS NULL OR is_black_friday NOT IN (0, 1) THEN 'Invalid black friday flag'
  END AS rejection_reason FROM normalized
)
SELECT * FROM reasoned WHERE rejection_reason IS NOT NULL
