-- One check-strategy snapshot run of extract t on the table `state`.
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
cur AS (SELECT * FROM state WHERE is_current),
ck AS (
    SELECT c.customer_id,
           bool_or(s.customer_id IS NULL OR c.email IS DISTINCT FROM s.email OR c.city IS DISTINCT FROM s.city
                   OR c.plan_tier IS DISTINCT FROM s.plan_tier OR c.account_status IS DISTINCT FROM s.account_status) AS closes
    FROM cur c LEFT JOIN src s USING (customer_id) GROUP BY c.customer_id)
SELECT * FROM state WHERE NOT is_current
UNION ALL
SELECT customer_id, email, city, plan_tier, account_status, updated_at, valid_from,
       CASE WHEN ck.closes THEN (SELECT t FROM first_ts) ELSE valid_to END, CASE WHEN ck.closes THEN false ELSE is_current END
FROM cur JOIN ck USING (customer_id)
UNION ALL
SELECT customer_id, email, city, plan_tier, account_status, updated_at, (SELECT t FROM first_ts), CAST(NULL AS TIMESTAMP), true
FROM src
WHERE customer_id NOT IN (SELECT customer_id FROM cur) OR customer_id IN (SELECT customer_id FROM ck WHERE closes)
