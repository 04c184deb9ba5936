SELECT customer_id, email, city, plan_tier, account_status, updated_at, snapshot_ts
FROM customer_snapshots
