WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY snapshot_ts, customer_id
        ORDER BY updated_at DESC NULLS LAST, email ASC NULLS LAST, city ASC NULLS LAST,
                 plan_tier ASC NULLS LAST, account_status ASC NULLS LAST) AS rn
    FROM customer_snapshots
),
first_ts AS (SELECT min(snapshot_ts) AS t FROM customer_snapshots),
src AS (SELECT r.* FROM ranked r, first_ts f WHERE r.rn = 1 AND r.snapshot_ts = f.t),
j AS (
    SELECT t.*, s.customer_id IS NOT NULL AND (t.email IS DISTINCT FROM s.email OR t.city IS DISTINCT FROM s.city
               OR t.plan_tier IS DISTINCT FROM s.plan_tier OR t.account_status IS DISTINCT FROM s.account_status) AS chg,
           s.email AS s_email, s.city AS s_city, s.plan_tier AS s_plan_tier, s.account_status AS s_account_status
    FROM dim_customer_current t LEFT JOIN src s USING (customer_id))
SELECT customer_key, customer_id, email, city, plan_tier, account_status, dbt_updated_at,
       'DELETE' AS action, true AS is_update, (SELECT t FROM first_ts) AS change_ts
FROM j WHERE chg
UNION ALL
SELECT customer_key, customer_id, s_email, s_city, s_plan_tier, s_account_status, (SELECT t FROM first_ts),
       'INSERT', true, (SELECT t FROM first_ts)
FROM j WHERE chg
UNION ALL
SELECT CAST(NULL AS BIGINT), customer_id, email, city, plan_tier, account_status, (SELECT t FROM first_ts),
       'INSERT', false, (SELECT t FROM first_ts)
FROM src s WHERE NOT EXISTS (SELECT 1 FROM dim_customer_current t WHERE t.customer_id = s.customer_id)
