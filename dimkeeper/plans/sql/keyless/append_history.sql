WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY snapshot_ts, customer_id
        ORDER BY updated_at DESC NULLS LAST, email ASC NULLS LAST, city ASC NULLS LAST,
                 plan_tier ASC NULLS LAST, account_status ASC NULLS LAST) AS rn
    FROM customer_snapshots
),
first_ts AS (SELECT min(snapshot_ts) AS t FROM customer_snapshots),
src AS (SELECT r.* FROM ranked r, first_ts f WHERE r.rn = 1 AND r.snapshot_ts = f.t),
run_rows AS (
    SELECT t.customer_id, t.city, t.plan_tier, t.account_status
    FROM dim_customer_current t JOIN src s USING (customer_id)
    WHERE t.city IS DISTINCT FROM s.city OR t.plan_tier IS DISTINCT FROM s.plan_tier
       OR t.account_status IS DISTINCT FROM s.account_status)
SELECT history_key, customer_id, city, plan_tier, account_status, changed_at, changed_by, CAST(NULL AS VARCHAR) AS run_id
FROM dim_customer_history
UNION ALL
SELECT CAST(NULL AS BIGINT), customer_id, city, plan_tier, account_status, (SELECT t FROM first_ts), 'pipeline', 'r1'
FROM run_rows
