SELECT * FROM customer_snapshots
WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM customer_snapshots WHERE snapshot_ts <= TIMESTAMP '2024-03-07 12:00:00')
