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
times AS (SELECT DISTINCT snapshot_ts FROM customer_snapshots ORDER BY snapshot_ts LIMIT 2),
t1 AS (SELECT min(snapshot_ts) AS t FROM times),
t2 AS (SELECT max(snapshot_ts) AS t FROM times),
r1 AS (SELECT * FROM dedup WHERE snapshot_ts = (SELECT t FROM t1)),
r2 AS (SELECT * FROM dedup WHERE snapshot_ts = (SELECT t FROM t2)),
j AS (
    SELECT coalesce(a.customer_id, b.customer_id) AS customer_id, a.customer_id IS NOT NULL AS a_in, b.customer_id IS NOT NULL AS b_in,
           a.email AS a_email, a.city AS a_city, a.plan_tier AS a_plan, a.account_status AS a_status, a.updated_at AS a_upd,
           b.email AS b_email, b.city AS b_city, b.plan_tier AS b_plan, b.account_status AS b_status, b.updated_at AS b_upd,
           (a.email IS DISTINCT FROM b.email OR a.city IS DISTINCT FROM b.city OR a.plan_tier IS DISTINCT FROM b.plan_tier
            OR a.account_status IS DISTINCT FROM b.account_status) AS diff
    FROM r1 a FULL OUTER JOIN r2 b USING (customer_id))
SELECT customer_id, a_email AS email, a_city AS city, a_plan AS plan_tier, a_status AS account_status, a_upd AS updated_at,
       (SELECT t FROM t1) AS valid_from,
       CASE WHEN NOT b_in OR diff THEN (SELECT t FROM t2) END AS valid_to,
       b_in AND NOT diff AS is_current
FROM j WHERE a_in
UNION ALL
SELECT customer_id, b_email, b_city, b_plan, b_status, b_upd, (SELECT t FROM t2), CAST(NULL AS TIMESTAMP), true
FROM j WHERE b_in AND (NOT a_in OR diff)
