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
times AS (SELECT snapshot_ts, lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS prev_ts
          FROM (SELECT DISTINCT snapshot_ts FROM customer_snapshots)),
prev AS (
    SELECT t.snapshot_ts, d.customer_id, d.email, d.city, d.plan_tier, d.account_status
    FROM times t JOIN dedup d ON d.snapshot_ts = t.prev_ts
    UNION ALL
    SELECT t.snapshot_ts, c.customer_id, c.email, c.city, c.plan_tier, c.account_status
    FROM times t, dim_customer_current c WHERE t.prev_ts IS NULL),
j AS (
    SELECT coalesce(n.snapshot_ts, o.snapshot_ts) AS snapshot_ts,
           n.customer_id IS NOT NULL AS n_in, o.customer_id IS NOT NULL AS o_in,
           (n.email IS NOT DISTINCT FROM o.email AND n.city IS NOT DISTINCT FROM o.city
            AND n.plan_tier IS NOT DISTINCT FROM o.plan_tier AND n.account_status IS NOT DISTINCT FROM o.account_status) AS same
    FROM dedup n FULL OUTER JOIN prev o ON n.snapshot_ts = o.snapshot_ts AND n.customer_id = o.customer_id),
raw AS (SELECT snapshot_ts, count(*) AS raw_rows FROM customer_snapshots GROUP BY snapshot_ts)
SELECT j.snapshot_ts, max(raw.raw_rows) AS raw_rows,
       count(*) FILTER (WHERE n_in) AS customers,
       count(*) FILTER (WHERE n_in AND NOT o_in) AS new_keys,
       count(*) FILTER (WHERE o_in AND NOT n_in) AS vanished_keys,
       count(*) FILTER (WHERE o_in AND n_in AND NOT same) AS changed_keys,
       count(*) FILTER (WHERE o_in AND n_in AND same) AS unchanged_keys
FROM j JOIN raw USING (snapshot_ts)
GROUP BY j.snapshot_ts
