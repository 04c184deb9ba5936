SELECT snapshot_ts, customer_id, 'email' AS column_name, email AS value, 'too_long' AS violation FROM customer_snapshots WHERE length(email) > 200
UNION ALL
SELECT snapshot_ts, customer_id, 'city' AS column_name, city AS value, 'too_long' AS violation FROM customer_snapshots WHERE length(city) > 100
UNION ALL
SELECT snapshot_ts, customer_id, 'plan_tier' AS column_name, plan_tier AS value, 'too_long' AS violation FROM customer_snapshots WHERE length(plan_tier) > 50
UNION ALL
SELECT snapshot_ts, customer_id, 'account_status' AS column_name, account_status AS value, 'too_long' AS violation FROM customer_snapshots WHERE length(account_status) > 20
UNION ALL
SELECT snapshot_ts, customer_id, 'plan_tier', plan_tier, 'not_allowed' FROM customer_snapshots WHERE plan_tier NOT IN ('free', 'starter', 'professional', 'enterprise')
UNION ALL
SELECT snapshot_ts, customer_id, 'account_status', account_status, 'not_allowed' FROM customer_snapshots WHERE account_status NOT IN ('active', 'suspended', 'churned')
