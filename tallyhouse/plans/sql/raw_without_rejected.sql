-- Raw rows whose transaction id was never rejected.
SELECT * FROM raw_txn
WHERE transaction_id NOT IN (SELECT transaction_id FROM rejected_txn WHERE transaction_id IS NOT NULL)
