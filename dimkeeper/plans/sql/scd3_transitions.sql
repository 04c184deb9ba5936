SELECT customer_id, prev_plan_tier, plan_tier, plan_changed_at
FROM dim_customer_scd3 WHERE plan_changed_at IS NOT NULL
