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
SELECT t.customer_id, t.city, t.plan_tier, t.account_status, (SELECT t FROM first_ts) AS changed_at, 'pipeline' AS changed_by
FROM dim_customer_current t JOIN src s USING (customer_id)
WHERE t.city IS DISTINCT FROM s.city OR t.plan_tier IS DISTINCT FROM s.plan_tier OR t.account_status IS DISTINCT FROM s.account_status
