WITH deleted AS (
  SELECT customer_id FROM customer_stream s
  WHERE change_ts = (SELECT max(change_ts) FROM customer_stream t WHERE t.customer_id = s.customer_id)
  GROUP BY customer_id HAVING bool_and(action = 'DELETE')
), held AS (
  SELECT 'dim_customer_scd2' AS table_name, customer_key AS row_key, customer_id, email, city, plan_tier, account_status, hashdiff FROM dim_customer_scd2
  UNION ALL SELECT 'dim_customer_scd3', customer_key, customer_id, email, city, plan_tier, account_status, NULL FROM dim_customer_scd3
  UNION ALL SELECT 'dim_customer_current', customer_key, customer_id, email, city, plan_tier, account_status, NULL FROM dim_customer_current
  UNION ALL SELECT 'dim_customer_history', history_key, customer_id, NULL, city, plan_tier, account_status, NULL FROM dim_customer_history
)
SELECT table_name, row_key, h.customer_id,
       CASE WHEN d.customer_id IS NULL THEN email END AS email, CASE WHEN d.customer_id IS NULL THEN city END AS city,
       plan_tier, account_status,
       CASE WHEN d.customer_id IS NULL OR table_name <> 'dim_customer_scd2' THEN hashdiff
            ELSE md5('||' || coalesce(plan_tier, '') || '|' || coalesce(account_status, '')) END AS hashdiff
FROM held h LEFT JOIN deleted d ON d.customer_id = h.customer_id
