SELECT *, md5(coalesce(email, '') || '|' || coalesce(city, '') || '|' || coalesce(plan_tier, '') || '|' || coalesce(account_status, '')) AS hashdiff
FROM customer_snapshots
