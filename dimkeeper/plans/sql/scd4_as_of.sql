WITH later AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at, history_key) AS rn
        FROM dim_customer_history WHERE changed_at > TIMESTAMP '2024-01-01 00:00:00')
    WHERE rn = 1)
SELECT c.customer_id,
       CASE WHEN h.customer_id IS NOT NULL THEN h.city ELSE c.city END AS city,
       CASE WHEN h.customer_id IS NOT NULL THEN h.plan_tier ELSE c.plan_tier END AS plan_tier,
       CASE WHEN h.customer_id IS NOT NULL THEN h.account_status ELSE c.account_status END AS account_status,
       CASE WHEN h.customer_id IS NOT NULL THEN 'history' ELSE 'current' END AS source
FROM dim_customer_current c LEFT JOIN later h USING (customer_id)
