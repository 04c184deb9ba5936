WITH logged AS (
  SELECT customer_id, city, plan_tier, account_status, changed_at AS valid_to,
         lag(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at, history_key) AS valid_from
  FROM dim_customer_history
), versions AS (
  SELECT l.customer_id, c.email, l.city, l.plan_tier, l.account_status, l.valid_from, l.valid_to
  FROM logged l LEFT JOIN dim_customer_current c USING (customer_id)
  UNION ALL
  SELECT c.customer_id, c.email, c.city, c.plan_tier, c.account_status, h.last, NULL
  FROM dim_customer_current c
  LEFT JOIN (SELECT customer_id, max(changed_at) AS last FROM dim_customer_history GROUP BY customer_id) h USING (customer_id)
)
SELECT NULL AS customer_key, customer_id, email, city, plan_tier, account_status,
       md5(coalesce(email, '') || '|' || coalesce(city, '') || '|' || coalesce(plan_tier, '') || '|' || coalesce(account_status, '')) AS hashdiff,
       coalesce(valid_from, TIMESTAMP '1900-01-01') AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM versions WHERE valid_to IS NULL OR valid_from IS DISTINCT FROM valid_to
