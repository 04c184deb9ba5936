SELECT customer_id, city, plan_tier, account_status, change_ts AS changed_at, 'stream_task' AS changed_by
FROM customer_stream WHERE action = 'INSERT'
