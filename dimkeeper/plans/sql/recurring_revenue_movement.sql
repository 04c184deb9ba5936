WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(valid_from))::TIMESTAMP, date_trunc('month', max(valid_from))::TIMESTAMP, INTERVAL 1 MONTH)) AS m
    FROM dim_customer_scd2),
instants AS (SELECT m AS x FROM months UNION SELECT m + INTERVAL 1 MONTH FROM months),
held AS (
    SELECT x, customer_id, CASE WHEN account_status = 'active' THEN coalesce(monthly_price_cents, 0) ELSE 0 END AS revenue
    FROM dim_customer_scd2 JOIN instants ON valid_from <= x AND (valid_to IS NULL OR x < valid_to) LEFT JOIN plan_tiers USING (plan_tier)
    QUALIFY row_number() OVER (PARTITION BY x, customer_id ORDER BY valid_from DESC, customer_key DESC) = 1),
pairs AS (
    SELECT m, coalesce(p.revenue, 0) AS a, coalesce(q.revenue, 0) AS b
    FROM months CROSS JOIN (SELECT DISTINCT customer_id FROM dim_customer_scd2) c
    LEFT JOIN held p ON p.x = m AND p.customer_id = c.customer_id
    LEFT JOIN held q ON q.x = m + INTERVAL 1 MONTH AND q.customer_id = c.customer_id)
SELECT strftime(m, '%Y-%m') AS month, sum(a)::BIGINT AS opening, coalesce(sum(b) FILTER (a = 0), 0)::BIGINT AS gained,
       coalesce(sum(b - a) FILTER (b > a AND a > 0), 0)::BIGINT AS expanded, coalesce(sum(a - b) FILTER (a > b AND b > 0), 0)::BIGINT AS reduced,
       coalesce(sum(a) FILTER (b = 0), 0)::BIGINT AS lost, sum(b)::BIGINT AS closing
FROM pairs GROUP BY m
