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
SELECT d.customer_key, d.customer_id, d.email,
       CASE WHEN chg THEN s.city ELSE d.city END AS city,
       CASE WHEN chg THEN s.plan_tier ELSE d.plan_tier END AS plan_tier,
       CASE WHEN chg THEN d.plan_tier ELSE d.prev_plan_tier END AS prev_plan_tier,
       CASE WHEN chg THEN s.account_status ELSE d.account_status END AS account_status,
       CASE WHEN chg THEN (SELECT t FROM first_ts) ELSE d.dbt_updated_at END AS dbt_updated_at,
       CASE WHEN chg AND d.plan_tier IS DISTINCT FROM s.plan_tier THEN (SELECT t FROM first_ts) ELSE d.plan_changed_at END AS plan_changed_at
FROM (SELECT d.*, s.customer_id IS NOT NULL AND (d.city IS DISTINCT FROM s.city OR d.plan_tier IS DISTINCT FROM s.plan_tier
             OR d.account_status IS DISTINCT FROM s.account_status) AS chg
      FROM dim_customer_scd3 d LEFT JOIN src s USING (customer_id)) d
LEFT JOIN src s USING (customer_id)
