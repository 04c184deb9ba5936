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
src AS (SELECT d.* FROM dedup d, first_ts f WHERE d.snapshot_ts = f.t),
s AS (SELECT customer_id, md5(coalesce(email, '') || '|' || coalesce(city, '') || '|' || coalesce(plan_tier, '') || '|' || coalesce(account_status, '')) AS h FROM src),
m AS (SELECT d.*, d.is_current AND s.h IS NOT NULL AND d.hashdiff IS DISTINCT FROM s.h AS hit
      FROM dim_customer_scd2 d LEFT JOIN s USING (customer_id))
SELECT customer_key, customer_id, email, city, plan_tier, account_status, hashdiff, valid_from,
       CASE WHEN hit THEN (SELECT t FROM first_ts) ELSE valid_to END AS valid_to,
       CASE WHEN hit THEN false ELSE is_current END AS is_current,
       dbt_created_at
FROM m
