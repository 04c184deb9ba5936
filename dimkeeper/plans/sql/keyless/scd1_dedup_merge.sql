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
j AS (SELECT t.*, s.customer_id IS NOT NULL AND (t.email IS NULL OR coalesce(t.email <> s.email, false) OR t.city IS NULL OR coalesce(t.city <> s.city, false) OR t.plan_tier IS NULL OR coalesce(t.plan_tier <> s.plan_tier, false) OR t.account_status IS NULL OR coalesce(t.account_status <> s.account_status, false)) AS chg,
             s.email AS s_email, s.city AS s_city, s.plan_tier AS s_plan_tier, s.account_status AS s_account_status
      FROM dim_customer_current t LEFT JOIN src s USING (customer_id))
SELECT customer_key, customer_id,
       CASE WHEN chg THEN s_email ELSE email END AS email,
       CASE WHEN chg THEN s_city ELSE city END AS city,
       CASE WHEN chg THEN s_plan_tier ELSE plan_tier END AS plan_tier,
       CASE WHEN chg THEN s_account_status ELSE account_status END AS account_status,
       CASE WHEN chg THEN (SELECT t FROM first_ts) ELSE dbt_updated_at END AS dbt_updated_at
FROM j
UNION ALL
SELECT CAST(NULL AS BIGINT), customer_id, email, city, plan_tier, account_status, (SELECT t FROM first_ts)
FROM src s WHERE NOT EXISTS (SELECT 1 FROM dim_customer_current t WHERE t.customer_id = s.customer_id)
