SELECT customer_id, count(*) AS versions FROM dim_customer_scd2 GROUP BY customer_id
