SELECT *, list_sort(list_distinct(list_filter([
    CASE WHEN email IS NULL THEN 'null_email' END,
    CASE WHEN length(email) > 200 OR length(city) > 100 OR length(plan_tier) > 50 OR length(account_status) > 20 THEN 'too_long' END,
    CASE WHEN plan_tier NOT IN ('free', 'starter', 'professional', 'enterprise')
           OR account_status NOT IN ('active', 'suspended', 'churned') THEN 'not_allowed' END
], lambda x: x IS NOT NULL))) AS reasons
FROM customer_snapshots
