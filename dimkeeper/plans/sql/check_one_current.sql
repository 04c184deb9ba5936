SELECT customer_id, count(*) AS current_rows FROM dim_customer_scd2
WHERE is_current GROUP BY customer_id HAVING count(*) > 1
