WITH ordered AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from, customer_key) AS next_from
    FROM dim_customer_scd2 WHERE valid_to IS NULL OR valid_to > valid_from),
cut AS (
    SELECT * REPLACE (CASE WHEN next_from IS NOT NULL AND (valid_to IS NULL OR valid_to > next_from) THEN next_from ELSE valid_to END AS valid_to)
    FROM ordered)
SELECT customer_key, customer_id, email, city, plan_tier, account_status,
       md5(coalesce(email, '') || '|' || coalesce(city, '') || '|' || coalesce(plan_tier, '') || '|' || coalesce(account_status, '')) AS hashdiff,
       valid_from, valid_to, valid_to IS NULL AS is_current, dbt_created_at
FROM cut WHERE valid_to IS NULL OR valid_to > valid_from
