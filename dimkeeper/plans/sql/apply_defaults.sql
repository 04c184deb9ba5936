SELECT customer_id, city, plan_tier, account_status,
       TIMESTAMP '2024-03-12 00:00:00' AS changed_at, 'pipeline' AS changed_by
FROM customer_snapshots
