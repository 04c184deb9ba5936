WITH staged AS (
    SELECT * FROM customer_snapshots
    QUALIFY row_number() OVER (PARTITION BY snapshot_ts, customer_id ORDER BY updated_at DESC, email NULLS LAST, city NULLS LAST,
                               plan_tier NULLS LAST, account_status NULLS LAST) = 1),
latest AS (
    SELECT *, md5(coalesce(email, '') || '|' || coalesce(city, '') || '|' || coalesce(plan_tier, '') || '|' || coalesce(account_status, '')) AS hashdiff
    FROM staged QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY snapshot_ts DESC) = 1),
changed AS (
    SELECT * FROM latest
    QUALIFY hashdiff IS DISTINCT FROM lag(hashdiff) OVER (PARTITION BY customer_id ORDER BY updated_at)),
history AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to FROM changed)
SELECT customer_id, email, city, plan_tier, account_status, hashdiff, updated_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM history
