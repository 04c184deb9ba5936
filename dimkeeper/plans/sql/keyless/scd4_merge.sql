-- One Type 4 load: the current table after the load and the history with this
-- run's old values appended (new customer and history keys left NULL).
WITH current_after AS (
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
src AS (SELECT d.* FROM dedup d, first_ts f WHERE d.snapshot_ts = f.t),
j AS (SELECT t.*, s.customer_id IS NOT NULL AND (t.city IS DISTINCT FROM s.city OR t.plan_tier IS DISTINCT FROM s.plan_tier OR t.account_status IS DISTINCT FROM s.account_status) AS chg,
             s.city AS s_city, s.plan_tier AS s_plan_tier, s.account_status AS s_account_status
      FROM dim_customer_current t LEFT JOIN src s USING (customer_id))
SELECT customer_key, customer_id, email,
       CASE WHEN chg THEN s_city ELSE city END AS city,
       CASE WHEN chg THEN s_plan_tier ELSE plan_tier END AS plan_tier,
       CASE WHEN chg THEN s_account_status ELSE account_status END AS account_status,
       CASE WHEN chg THEN (SELECT t FROM first_ts) ELSE dbt_updated_at END AS dbt_updated_at
FROM j
UNION ALL
SELECT CAST(NULL AS BIGINT), customer_id, email, city, plan_tier, account_status, (SELECT t FROM first_ts)
FROM src s WHERE NOT EXISTS (SELECT 1 FROM dim_customer_current t WHERE t.customer_id = s.customer_id)
),
logged AS (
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
), first_ts AS (SELECT min(snapshot_ts) AS t FROM customer_snapshots),
src AS (SELECT d.* FROM dedup d, first_ts f WHERE d.snapshot_ts = f.t)
SELECT t.customer_id, t.city, t.plan_tier, t.account_status, (SELECT t FROM first_ts) AS changed_at, 'pipeline' AS changed_by
FROM dim_customer_current t JOIN src s USING (customer_id)
WHERE t.city IS DISTINCT FROM s.city OR t.plan_tier IS DISTINCT FROM s.plan_tier OR t.account_status IS DISTINCT FROM s.account_status
)
SELECT 'current' AS "table", customer_key, CAST(NULL AS BIGINT) AS history_key, customer_id, email, city,
       plan_tier, account_status, dbt_updated_at, CAST(NULL AS TIMESTAMP) AS changed_at, CAST(NULL AS VARCHAR) AS changed_by
FROM current_after
UNION ALL
SELECT 'history', NULL, history_key, customer_id, NULL, city, plan_tier, account_status, NULL, changed_at, changed_by
FROM dim_customer_history
UNION ALL
SELECT 'history', NULL, NULL, customer_id, NULL, city, plan_tier, account_status, NULL, changed_at, changed_by
FROM logged
