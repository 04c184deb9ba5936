WITH times AS (SELECT DISTINCT snapshot_ts FROM customer_snapshots),
present AS (SELECT DISTINCT snapshot_ts, customer_id FROM customer_snapshots)
SELECT x.snapshot_ts, d.customer_key, d.customer_id
FROM dim_customer_scd2 d, times x
WHERE d.is_current
  AND NOT EXISTS (SELECT 1 FROM present p WHERE p.snapshot_ts = x.snapshot_ts AND p.customer_id = d.customer_id)
