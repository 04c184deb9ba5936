SELECT snapshot_ts, customer_id, count(*) AS row_count
FROM customer_snapshots GROUP BY snapshot_ts, customer_id HAVING count(*) > 1
