SELECT 'customer_snapshots' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_count FROM customer_snapshots
UNION ALL
SELECT 'customer_snapshots' AS table_name, 'email' AS column_name, count(*) FILTER (WHERE email IS NULL) AS null_count FROM customer_snapshots
UNION ALL
SELECT 'customer_snapshots' AS table_name, 'updated_at' AS column_name, count(*) FILTER (WHERE updated_at IS NULL) AS null_count FROM customer_snapshots
UNION ALL
SELECT 'dim_customer_scd2', 'customer_key', count(*) FILTER (WHERE customer_key IS NULL) FROM dim_customer_scd2
UNION ALL
SELECT 'dim_customer_scd2', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM dim_customer_scd2
UNION ALL
SELECT 'dim_customer_scd2', 'hashdiff', count(*) FILTER (WHERE hashdiff IS NULL) FROM dim_customer_scd2
UNION ALL
SELECT 'dim_customer_scd2', 'valid_from', count(*) FILTER (WHERE valid_from IS NULL) FROM dim_customer_scd2
UNION ALL
SELECT 'dim_customer_scd2', 'is_current', count(*) FILTER (WHERE is_current IS NULL) FROM dim_customer_scd2
UNION ALL
SELECT 'dim_customer_scd2', 'dbt_created_at', count(*) FILTER (WHERE dbt_created_at IS NULL) FROM dim_customer_scd2
