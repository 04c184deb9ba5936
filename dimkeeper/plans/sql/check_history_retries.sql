SELECT customer_id, city, plan_tier, account_status, changed_at, changed_by,
       count(*) AS copies, min(history_key) AS first_history_key
FROM dim_customer_history
GROUP BY customer_id, city, plan_tier, account_status, changed_at, changed_by
HAVING count(*) > 1
