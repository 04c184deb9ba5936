WITH last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id
            ORDER BY change_ts DESC, CASE WHEN action = 'INSERT' THEN 1 ELSE 0 END DESC,
                     updated_at DESC NULLS LAST, email ASC NULLS LAST, city ASC NULLS LAST,
                     plan_tier ASC NULLS LAST, account_status ASC NULLS LAST) AS rn
        FROM customer_stream)
    WHERE rn = 1)
SELECT c.* FROM dim_customer_current c
WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.customer_id = c.customer_id)
UNION ALL
SELECT c.customer_key, l.customer_id, l.email, l.city, l.plan_tier, l.account_status, l.change_ts
FROM last l LEFT JOIN dim_customer_current c USING (customer_id)
WHERE l.action = 'INSERT'
