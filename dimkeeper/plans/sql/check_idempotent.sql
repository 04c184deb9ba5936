-- A Type 2 load of the earliest extract, then the same extract loaded again one
-- day later on its result; rows compared whole, with multiplicity (new
-- surrogate keys left NULL on both sides, which a rerun that issues no keys
-- does not affect).
WITH before_load AS (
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
s AS (SELECT *, md5(coalesce(email, '') || '|' || coalesce(city, '') || '|' || coalesce(plan_tier, '') || '|' || coalesce(account_status, '')) AS h FROM src),
cur AS (SELECT * FROM dim_customer_scd2 WHERE is_current),
rest AS (SELECT * FROM dim_customer_scd2 WHERE NOT is_current),
ck AS (SELECT c.customer_id,
              bool_or(s.customer_id IS NOT NULL AND c.hashdiff IS DISTINCT FROM s.h) AS any_diff,
              bool_or(s.customer_id IS NOT NULL AND c.hashdiff IS NOT DISTINCT FROM s.h) AS any_same,
              bool_or(s.customer_id IS NULL) AS absent
       FROM cur c LEFT JOIN s USING (customer_id) GROUP BY c.customer_id)
SELECT * FROM rest
UNION ALL
SELECT customer_key, customer_id, email, city, plan_tier, account_status, hashdiff, valid_from,
       CASE WHEN ck.any_diff OR ck.absent THEN (SELECT t FROM first_ts) ELSE valid_to END AS valid_to,
       CASE WHEN ck.any_diff OR ck.absent THEN false ELSE is_current END AS is_current, dbt_created_at
FROM cur JOIN ck USING (customer_id)
UNION ALL
SELECT CAST(NULL AS BIGINT), customer_id, email, city, plan_tier, account_status, h, (SELECT t FROM first_ts), CAST(NULL AS TIMESTAMP), true, (SELECT t FROM first_ts)
FROM s WHERE customer_id NOT IN (SELECT customer_id FROM ck) OR customer_id IN (SELECT customer_id FROM ck WHERE any_diff)
),
after_load AS (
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
s AS (SELECT *, md5(coalesce(email, '') || '|' || coalesce(city, '') || '|' || coalesce(plan_tier, '') || '|' || coalesce(account_status, '')) AS h FROM src),
cur AS (SELECT * FROM before_load WHERE is_current),
rest AS (SELECT * FROM before_load WHERE NOT is_current),
ck AS (SELECT c.customer_id,
              bool_or(s.customer_id IS NOT NULL AND c.hashdiff IS DISTINCT FROM s.h) AS any_diff,
              bool_or(s.customer_id IS NOT NULL AND c.hashdiff IS NOT DISTINCT FROM s.h) AS any_same,
              bool_or(s.customer_id IS NULL) AS absent
       FROM cur c LEFT JOIN s USING (customer_id) GROUP BY c.customer_id)
SELECT * FROM rest
UNION ALL
SELECT customer_key, customer_id, email, city, plan_tier, account_status, hashdiff, valid_from,
       CASE WHEN ck.any_diff OR ck.absent THEN (SELECT t + INTERVAL 1 DAY FROM first_ts) ELSE valid_to END AS valid_to,
       CASE WHEN ck.any_diff OR ck.absent THEN false ELSE is_current END AS is_current, dbt_created_at
FROM cur JOIN ck USING (customer_id)
UNION ALL
SELECT CAST(NULL AS BIGINT), customer_id, email, city, plan_tier, account_status, h, (SELECT t + INTERVAL 1 DAY FROM first_ts), CAST(NULL AS TIMESTAMP), true, (SELECT t + INTERVAL 1 DAY FROM first_ts)
FROM s WHERE customer_id NOT IN (SELECT customer_id FROM ck) OR customer_id IN (SELECT customer_id FROM ck WHERE any_diff)
)
SELECT (SELECT count(*) FROM before_load) AS rows_before,
       (SELECT count(*) FROM after_load) AS rows_after,
       (SELECT count(*) FROM (SELECT * FROM after_load EXCEPT ALL SELECT * FROM before_load)) AS added,
       (SELECT count(*) FROM (SELECT * FROM before_load EXCEPT ALL SELECT * FROM after_load)) AS removed
