SELECT * FROM dim_customer_scd2 WHERE is_current
