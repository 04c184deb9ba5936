SELECT * FROM dim_customer_current
