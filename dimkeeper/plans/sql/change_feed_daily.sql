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
times AS (SELECT snapshot_ts, lead(snapshot_ts) OVER (ORDER BY snapshot_ts) AS next_ts
          FROM (SELECT DISTINCT snapshot_ts FROM customer_snapshots)),
newer AS (SELECT d.* FROM dedup d WHERE d.snapshot_ts > (SELECT min(snapshot_ts) FROM times)),
older AS (SELECT d.customer_id, d.email, d.city, d.plan_tier, d.account_status, d.updated_at, t.next_ts AS snapshot_ts
          FROM dedup d JOIN times t ON d.snapshot_ts = t.snapshot_ts WHERE t.next_ts IS NOT NULL),
j AS (
    SELECT coalesce(n.snapshot_ts, o.snapshot_ts) AS change_ts, n.customer_id IS NOT NULL AS n_in, o.customer_id IS NOT NULL AS o_in,
           coalesce(n.customer_id, o.customer_id) AS customer_id,
           n.email AS n_email, n.city AS n_city, n.plan_tier AS n_plan, n.account_status AS n_status, n.updated_at AS n_upd,
           o.email AS o_email, o.city AS o_city, o.plan_tier AS o_plan, o.account_status AS o_status, o.updated_at AS o_upd
    FROM newer n FULL OUTER JOIN older o ON n.snapshot_ts = o.snapshot_ts AND n.customer_id = o.customer_id),
k AS (
    SELECT *, n_in AND o_in AND (n_email IS DISTINCT FROM o_email OR n_city IS DISTINCT FROM o_city
        OR n_plan IS DISTINCT FROM o_plan OR n_status IS DISTINCT FROM o_status OR n_upd IS DISTINCT FROM o_upd) AS upd
    FROM j)
SELECT customer_id, o_email AS email, o_city AS city, o_plan AS plan_tier, o_status AS account_status, o_upd AS updated_at,
       'DELETE' AS action, upd AS is_update, change_ts
FROM k WHERE o_in AND (NOT n_in OR upd)
UNION ALL
SELECT customer_id, n_email, n_city, n_plan, n_status, n_upd, 'INSERT', upd, change_ts
FROM k WHERE n_in AND (NOT o_in OR upd)
