SELECT history_key, customer_id, city, plan_tier, account_status, changed_at, changed_by FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, history_key DESC) AS rn
    FROM dim_customer_history WHERE changed_at <= TIMESTAMP '2024-01-01 00:00:00')
WHERE rn = 1
