WITH b AS (SELECT min(valid_from) AS lo, max(valid_from) AS hi FROM dim_customer_scd2),
days AS (
    SELECT CAST(d AS TIMESTAMP) AS x FROM b,
    generate_series(CAST(CASE WHEN lo = date_trunc('day', lo) THEN lo ELSE date_trunc('day', lo) + INTERVAL 1 DAY END AS TIMESTAMP),
                    CAST(date_trunc('day', hi) AS TIMESTAMP), INTERVAL 1 DAY) AS g(d))
SELECT CAST(x AS DATE) AS day, plan_tier, count(DISTINCT customer_id) AS customers
FROM days JOIN dim_customer_scd2 d ON d.valid_from <= x AND (d.valid_to IS NULL OR x < d.valid_to)
GROUP BY 1, 2
