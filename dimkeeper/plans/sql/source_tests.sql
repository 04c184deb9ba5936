WITH times AS (SELECT DISTINCT snapshot_ts FROM customer_snapshots),
nn AS (
    SELECT snapshot_ts,
           count(*) FILTER (WHERE customer_id IS NULL) AS a,
           count(*) FILTER (WHERE email IS NULL) AS b,
           count(*) FILTER (WHERE updated_at IS NULL) AS c
    FROM customer_snapshots GROUP BY snapshot_ts),
dup AS (
    SELECT snapshot_ts, count(*) AS d FROM (
        SELECT snapshot_ts, customer_id FROM customer_snapshots
        WHERE customer_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY snapshot_ts)
SELECT t.snapshot_ts, 'not_null_customer_id' AS test, nn.a AS failures FROM times t JOIN nn USING (snapshot_ts)
UNION ALL SELECT t.snapshot_ts, 'not_null_email', nn.b FROM times t JOIN nn USING (snapshot_ts)
UNION ALL SELECT t.snapshot_ts, 'not_null_updated_at', nn.c FROM times t JOIN nn USING (snapshot_ts)
UNION ALL SELECT t.snapshot_ts, 'unique_customer_id', coalesce(dup.d, 0) FROM times t LEFT JOIN dup USING (snapshot_ts)
