SELECT * FROM dim_customer_scd2
