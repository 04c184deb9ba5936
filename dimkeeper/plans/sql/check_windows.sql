WITH n AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from, customer_key) AS next_from,
           count(*) OVER (PARTITION BY customer_id ORDER BY valid_from, customer_key ROWS BETWEEN 1 FOLLOWING AND 1 FOLLOWING) AS has_next
    FROM dim_customer_scd2)
SELECT customer_key, customer_id, 'inverted' AS problem FROM n WHERE valid_to IS NOT NULL AND valid_to <= valid_from
UNION ALL
SELECT customer_key, customer_id, 'overlap' FROM n WHERE has_next = 1 AND (valid_to IS NULL OR valid_to > next_from)
UNION ALL
SELECT customer_key, customer_id, 'flag' FROM n WHERE is_current IS DISTINCT FROM (valid_to IS NULL)
