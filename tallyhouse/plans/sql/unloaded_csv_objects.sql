-- CSV objects not recorded as loaded, with their line counts.
SELECT object_key, count(*) AS row_count
FROM drop_rows
WHERE suffix(object_key, '.csv')
  AND object_key NOT IN (SELECT object_key FROM load_ledger WHERE source = 'csv' AND object_key IS NOT NULL)
GROUP BY object_key
