WITH h AS (
    SELECT customer_key, customer_id, email, city, plan_tier, account_status, valid_from, valid_to, is_current,
           md5(coalesce(email, '') || '|' || coalesce(city, '') || '|' || coalesce(plan_tier, '') || '|' || coalesce(account_status, '')) AS hashdiff
    FROM dim_customer_scd2),
p AS (
    SELECT *, lag(hashdiff) OVER w AS p_hash, lag(valid_to) OVER w AS p_to
    FROM h WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from, customer_key)),
s AS (
    SELECT *, sum(CASE WHEN p_hash IS NOT NULL AND p_hash = hashdiff AND p_to = valid_from THEN 0 ELSE 1 END)
              OVER (PARTITION BY customer_id ORDER BY valid_from, customer_key ROWS UNBOUNDED PRECEDING) AS run
    FROM p),
r AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, run ORDER BY valid_from, customer_key) AS first_rn,
              row_number() OVER (PARTITION BY customer_id, run ORDER BY valid_from DESC, customer_key DESC) AS last_rn
    FROM s)
SELECT f.customer_key, f.customer_id, f.email, f.city, f.plan_tier, f.account_status, f.hashdiff, f.valid_from,
       l.valid_to, l.is_current
FROM r f JOIN r l ON f.customer_id = l.customer_id AND f.run = l.run AND l.last_rn = 1
WHERE f.first_rn = 1
