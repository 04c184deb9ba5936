WITH first_ts AS (SELECT min(snapshot_ts) AS t FROM customer_snapshots),
present AS (SELECT DISTINCT customer_id FROM customer_snapshots, first_ts WHERE snapshot_ts = first_ts.t),
m AS (SELECT d.*, d.is_current AND NOT EXISTS (SELECT 1 FROM present p WHERE p.customer_id = d.customer_id) AS hit
      FROM dim_customer_scd2 d)
SELECT customer_key, customer_id, email, city, plan_tier, account_status, hashdiff, valid_from,
       CASE WHEN hit THEN (SELECT t FROM first_ts) ELSE valid_to END AS valid_to,
       CASE WHEN hit THEN false ELSE is_current END AS is_current,
       dbt_created_at
FROM m
