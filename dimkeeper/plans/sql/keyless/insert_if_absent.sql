WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY snapshot_ts, customer_id
        ORDER BY updated_at DESC NULLS LAST, email ASC NULLS LAST, city ASC NULLS LAST,
                 plan_tier ASC NULLS LAST, account_status ASC NULLS LAST) AS rn
    FROM customer_snapshots
),
dedup AS (
    SELECT customer_id, email, city, plan_tier, account_status, updated_at, snapshot_ts
    FROM ranked WHERE rn = 1
),
first_ts AS (SELECT min(snapshot_ts) AS t FROM customer_snapshots),
src AS (SELECT d.* FROM dedup d, first_ts f WHERE d.snapshot_ts = f.t)
SELECT * FROM dim_customer_scd3
UNION ALL
SELECT CAST(NULL AS BIGINT), customer_id, email, city, plan_tier, CAST(NULL AS VARCHAR), account_status, (SELECT t FROM first_ts), CAST(NULL AS TIMESTAMP)
FROM src s WHERE NOT EXISTS (SELECT 1 FROM dim_customer_scd3 t WHERE t.customer_id = s.customer_id)
