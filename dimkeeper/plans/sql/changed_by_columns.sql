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
)
SELECT s.snapshot_ts, s.customer_id, s.email, s.city, s.plan_tier, s.account_status
FROM dedup s JOIN dim_customer_current t USING (customer_id)
WHERE t.email IS DISTINCT FROM s.email OR t.city IS DISTINCT FROM s.city
   OR t.plan_tier IS DISTINCT FROM s.plan_tier OR t.account_status IS DISTINCT FROM s.account_status
