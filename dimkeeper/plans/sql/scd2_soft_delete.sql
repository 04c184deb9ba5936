WITH times AS (SELECT DISTINCT snapshot_ts FROM customer_snapshots),
present AS (SELECT DISTINCT snapshot_ts, customer_id FROM customer_snapshots),
miss AS (
    SELECT d.customer_id, min(x.snapshot_ts) AS t
    FROM (SELECT DISTINCT customer_id FROM dim_customer_scd2 WHERE is_current) d, times x
    WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.snapshot_ts = x.snapshot_ts AND p.customer_id = d.customer_id)
    GROUP BY d.customer_id)
SELECT d.customer_key, d.customer_id, d.email, d.city, d.plan_tier, d.account_status, d.hashdiff, d.valid_from,
       CASE WHEN d.is_current AND m.t IS NOT NULL THEN m.t ELSE d.valid_to END AS valid_to,
       CASE WHEN d.is_current AND m.t IS NOT NULL THEN false ELSE d.is_current END AS is_current,
       d.dbt_created_at
FROM dim_customer_scd2 d LEFT JOIN miss m USING (customer_id)
