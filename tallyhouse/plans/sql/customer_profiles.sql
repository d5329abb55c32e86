-- Per customer: spend, whole items, favourite category (by transactions, ties by
-- name, NULL last) and favourite UTC weekday (ties alphabetically).
WITH totals AS (
  SELECT customer_id, CAST(sum(purchase_amount) AS DOUBLE) AS total_amount,
    CAST(round(coalesce(sum(quantity), 0)) AS BIGINT) AS total_items
  FROM fact_sales GROUP BY customer_id
), cats AS (
  SELECT f.customer_id, d.product_category, count(*) AS n
  FROM fact_sales f JOIN dim_product d ON f.product_id = d.product_id
  GROUP BY 1, 2
), cat_pick AS (
  SELECT customer_id, product_category AS preferred_category,
    row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, product_category ASC NULLS LAST) AS rn
  FROM cats
), days AS (
  SELECT customer_id, dayname(timezone('UTC', purchase_date)) AS day, count(*) AS n
  FROM fact_sales GROUP BY 1, 2
), day_pick AS (
  SELECT customer_id, day AS preferred_buying_day,
    row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, day ASC NULLS LAST) AS rn
  FROM days
)
SELECT t.customer_id, t.total_amount, t.total_items, c.preferred_category, w.preferred_buying_day
FROM totals t
LEFT JOIN cat_pick c ON c.customer_id = t.customer_id AND c.rn = 1
LEFT JOIN day_pick w ON w.customer_id = t.customer_id AND w.rn = 1
