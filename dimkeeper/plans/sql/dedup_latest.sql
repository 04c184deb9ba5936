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
SELECT * FROM dedup
