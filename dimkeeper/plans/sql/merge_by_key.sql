WITH obs AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id, observed_at ORDER BY observation_id DESC) AS rn
        FROM customer_observations) WHERE rn = 1),
h AS (SELECT customer_id, observed_at, email, city, plan_tier, account_status, md5(coalesce(email, '') || '|' || coalesce(city, '') || '|' || coalesce(plan_tier, '') || '|' || coalesce(account_status, '')) AS hashdiff FROM obs),
p AS (SELECT *, lag(hashdiff) OVER (PARTITION BY customer_id ORDER BY observed_at) AS prev_hash FROM h),
k AS (SELECT * FROM p WHERE prev_hash IS NULL OR prev_hash <> hashdiff),
history AS (
    SELECT customer_id, email, city, plan_tier, account_status, hashdiff, observed_at AS valid_from,
           lead(observed_at) OVER (PARTITION BY customer_id ORDER BY observed_at) AS valid_to
    FROM k),
delta AS (SELECT *, valid_to IS NULL AS is_current FROM history)
SELECT customer_id, email, city, plan_tier, account_status, hashdiff, valid_from, valid_to, is_current
FROM dim_customer_scd2 t
WHERE NOT EXISTS (SELECT 1 FROM delta d WHERE d.customer_id = t.customer_id AND d.valid_from = t.valid_from)
UNION ALL
SELECT * FROM delta
