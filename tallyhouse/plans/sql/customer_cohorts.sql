-- Returning customers and their revenue by month of first purchase.
WITH dated AS (
  SELECT *, CAST(timezone('UTC', purchase_date) AS DATE) AS d FROM fact_sales WHERE purchase_date IS NOT NULL
), starts AS (
  SELECT customer_id, min(d) AS first_day FROM dated GROUP BY 1
), won AS (
  SELECT s.customer_id, first_day, coalesce(bool_or(is_black_friday = 1), false) AS won_by_campaign
  FROM starts s JOIN dated f ON f.customer_id = s.customer_id AND f.d = s.first_day GROUP BY 1, 2
), sizes AS (
  SELECT date_trunc('month', first_day) AS m, won_by_campaign, count(*) AS cohort_size FROM won GROUP BY 1, 2
)
SELECT CAST(date_trunc('month', first_day) AS DATE) AS cohort_month, w.won_by_campaign,
  CAST(datediff('month', first_day, d) AS INTEGER) AS months_since, any_value(cohort_size) AS cohort_size,
  count(DISTINCT f.customer_id) AS customers, count(DISTINCT f.customer_id) / any_value(cohort_size) AS retention,
  CAST(coalesce(sum(purchase_amount), 0) AS DOUBLE) AS revenue
FROM dated f JOIN won w ON w.customer_id = f.customer_id
JOIN sizes z ON z.m = date_trunc('month', first_day) AND z.won_by_campaign = w.won_by_campaign
GROUP BY 1, 2, 3
