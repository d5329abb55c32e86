-- Rejected rows and distinct customers per rejection day and reason.
SELECT CAST(rejected_at AS DATE) AS rejected_day, rejection_reason,
  count(*) AS rejected, count(DISTINCT customer_id) AS customers
FROM rejected_txn
GROUP BY 1, 2
