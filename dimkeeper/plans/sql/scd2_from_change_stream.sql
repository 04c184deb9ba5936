WITH ev AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id, change_ts
            ORDER BY CASE WHEN action = 'INSERT' THEN 1 ELSE 0 END DESC, updated_at DESC NULLS LAST,
                     email ASC NULLS LAST, city ASC NULLS LAST, plan_tier ASC NULLS LAST, account_status ASC NULLS LAST) AS rn
        FROM customer_stream) WHERE rn = 1),
p AS (SELECT *, lag(action) OVER (PARTITION BY customer_id ORDER BY change_ts) AS prev_action FROM ev),
k AS (SELECT * FROM p WHERE action = 'INSERT' OR (prev_action = 'INSERT')),
v AS (SELECT *, lead(change_ts) OVER (PARTITION BY customer_id ORDER BY change_ts) AS next_ts FROM k)
SELECT customer_id, email, city, plan_tier, account_status, md5(coalesce(email, '') || '|' || coalesce(city, '') || '|' || coalesce(plan_tier, '') || '|' || coalesce(account_status, '')) AS hashdiff,
       change_ts AS valid_from, next_ts AS valid_to, next_ts IS NULL AS is_current
FROM v WHERE action = 'INSERT'
