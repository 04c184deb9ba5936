SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY valid_from, customer_key) AS INTEGER) AS version_no
FROM dim_customer_scd2
