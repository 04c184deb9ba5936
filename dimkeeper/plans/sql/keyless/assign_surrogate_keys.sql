SELECT DISTINCT s.customer_id, CAST(NULL AS BIGINT) AS customer_key
FROM customer_snapshots s
WHERE NOT EXISTS (SELECT 1 FROM dim_customer_scd2 d WHERE d.customer_id = s.customer_id)
