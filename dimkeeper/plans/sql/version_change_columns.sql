WITH p AS (
    SELECT customer_id, customer_key AS to_key, valid_from AS changed_at, email, city, plan_tier, account_status,
           lag(customer_key) OVER w AS from_key, lag(email) OVER w AS p_email, lag(city) OVER w AS p_city,
           lag(plan_tier) OVER w AS p_plan, lag(account_status) OVER w AS p_status, row_number() OVER w AS rn
    FROM dim_customer_scd2 WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from, customer_key))
SELECT customer_id, from_key, to_key, changed_at,
       list_filter([
           CASE WHEN email IS DISTINCT FROM p_email THEN 'email' END,
           CASE WHEN city IS DISTINCT FROM p_city THEN 'city' END,
           CASE WHEN plan_tier IS DISTINCT FROM p_plan THEN 'plan_tier' END,
           CASE WHEN account_status IS DISTINCT FROM p_status THEN 'account_status' END], lambda x: x IS NOT NULL) AS changed
FROM p WHERE rn > 1
