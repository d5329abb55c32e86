-- List-price revenue, actual revenue and their difference by discount class.
SELECT CASE WHEN discount_pct > 0 THEN 'DISCOUNT' ELSE 'NO_DISCOUNT' END AS discount_type,
  CAST(sum(original_price * quantity) AS DOUBLE) AS list_revenue,
  CAST(sum(purchase_amount) AS DOUBLE) AS actual_revenue,
  CAST(sum(original_price * quantity) - sum(purchase_amount) AS DOUBLE) AS discount_cost
FROM fact_sales GROUP BY 1
