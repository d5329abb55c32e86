-- Per fact: discount class, amount gap, UTC weekday, UTC day and whole units.
SELECT transaction_id,
  CASE WHEN discount_pct > 0 THEN 'DISCOUNT' ELSE 'NO_DISCOUNT' END AS discount_type,
  CAST(abs(purchase_amount - final_price * quantity) AS DECIMAL(38,8)) AS amount_gap,
  dayname(timezone('UTC', purchase_date)) AS weekday,
  CAST(timezone('UTC', purchase_date) AS DATE) AS purchase_day,
  CAST(round(coalesce(quantity, 0)) AS BIGINT) AS whole_units
FROM fact_sales
