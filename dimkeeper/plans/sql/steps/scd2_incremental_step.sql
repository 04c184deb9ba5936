-- One event-clock model run of extract t on the table `state` (late rows ignored).
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY snapshot_ts, customer_id
        ORDER BY updated_at DESC NULLS LAST, email ASC NULLS LAST, city ASC NULLS LAST,
                 plan_tier ASC NULLS LAST, account_status ASC NULLS LAST) AS rn
    FROM customer_snapshots
),
first_ts AS (SELECT min(snapshot_ts) AS t FROM customer_snapshots),
src AS (SELECT r.customer_id, r.email, r.city, r.plan_tier, r.account_status, r.updated_at
        FROM ranked r, first_ts f WHERE r.rn = 1 AND r.snapshot_ts = f.t),
s AS (SELECT *, md5(coalesce(email, '') || '|' || coalesce(city, '') || '|' || coalesce(plan_tier, '') || '|' || coalesce(account_status, '')) AS h FROM src),
j AS (SELECT s.*, c.valid_from AS c_from, c.customer_id IS NOT NULL AS has_cur,
             (c.customer_id IS NULL OR c.hashdiff IS DISTINCT FROM s.h) AS changed,
             c.email AS c_email, c.city AS c_city, c.plan_tier AS c_plan, c.account_status AS c_status, c.hashdiff AS c_hash
      FROM s LEFT JOIN state c ON c.customer_id = s.customer_id AND c.is_current),
delta AS (
    SELECT customer_id, c_email AS email, c_city AS city, c_plan AS plan_tier, c_status AS account_status, c_hash AS hashdiff,
           c_from AS valid_from, updated_at AS valid_to, false AS is_current
    FROM j WHERE changed AND has_cur AND updated_at > c_from
    UNION ALL
    SELECT customer_id, email, city, plan_tier, account_status, h, updated_at, CAST(NULL AS TIMESTAMP), true
    FROM j WHERE changed AND (NOT has_cur OR updated_at >= c_from))
SELECT t.* FROM state t
WHERE NOT EXISTS (SELECT 1 FROM delta d WHERE d.customer_id = t.customer_id AND d.valid_from = t.valid_from)
UNION ALL
SELECT * FROM delta
