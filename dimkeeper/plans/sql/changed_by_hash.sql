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
cur AS (SELECT customer_id, min(hashdiff) AS hmin, max(hashdiff) AS hmax
        FROM dim_customer_scd2 WHERE is_current GROUP BY customer_id),
s AS (SELECT *, md5(coalesce(email, '') || '|' || coalesce(city, '') || '|' || coalesce(plan_tier, '') || '|' || coalesce(account_status, '')) AS hashdiff FROM dedup)
SELECT s.snapshot_ts, s.customer_id, s.email, s.city, s.plan_tier, s.account_status, s.hashdiff
FROM s LEFT JOIN cur USING (customer_id)
WHERE cur.hmin IS NULL OR cur.hmin <> s.hashdiff OR cur.hmax <> s.hashdiff
