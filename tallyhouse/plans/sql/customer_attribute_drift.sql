-- Raw rows whose customer attributes differ from the customer dimension.
SELECT r.transaction_id, r.customer_id,
  concat_ws(',',
    CASE WHEN r.age_group IS DISTINCT FROM d.age_group THEN 'age_group' END,
    CASE WHEN r.gender IS DISTINCT FROM d.gender THEN 'gender' END,
    CASE WHEN r.city IS DISTINCT FROM d.city THEN 'city' END,
    CASE WHEN r.customer_segment IS DISTINCT FROM d.customer_segment THEN 'customer_segment' END) AS changed
FROM raw_txn r JOIN dim_customer d ON r.customer_id = d.customer_id
WHERE r.age_group IS DISTINCT FROM d.age_group OR r.gender IS DISTINCT FROM d.gender
   OR r.city IS DISTINCT FROM d.city OR r.customer_segment IS DISTINCT FROM d.customer_segment
