WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY snapshot_ts, customer_id
        ORDER BY updated_at DESC NULLS LAST, email ASC NULLS LAST, city ASC NULLS LAST,
                 plan_tier ASC NULLS LAST, account_status ASC NULLS LAST) AS rn
    FROM customer_snapshots
),
first_ts AS (SELECT min(snapshot_ts) AS t FROM customer_snapshots),
src AS (
    SELECT r.*, md5(coalesce(email, '') || '|' || coalesce(city, '') || '|' || coalesce(plan_tier, '') || '|' || coalesce(account_status, '')) AS h
    FROM ranked r, first_ts f WHERE r.rn = 1 AND r.snapshot_ts = f.t),
cur AS (SELECT * FROM dim_customer_scd2 WHERE is_current),
changed AS (
    SELECT c.customer_id FROM cur c LEFT JOIN src s USING (customer_id)
    GROUP BY c.customer_id
    HAVING bool_or(s.customer_id IS NULL OR c.hashdiff IS DISTINCT FROM s.h)),
before AS (
    SELECT DISTINCT plan_tier, customer_id FROM dim_customer_scd2, first_ts f
    WHERE valid_from <= f.t - INTERVAL 1 MICROSECOND AND (valid_to IS NULL OR f.t - INTERVAL 1 MICROSECOND < valid_to)),
after AS (
    -- rows the load leaves untouched and still valid at t, plus the versions it opens at t
    SELECT DISTINCT plan_tier, customer_id FROM (
        SELECT d.plan_tier, d.customer_id FROM dim_customer_scd2 d, first_ts f
        WHERE d.valid_from <= f.t AND (d.valid_to IS NULL OR f.t < d.valid_to)
          AND NOT (d.is_current AND d.customer_id IN (SELECT customer_id FROM changed))
        UNION ALL
        SELECT s.plan_tier, s.customer_id FROM src s
        WHERE s.customer_id IN (SELECT customer_id FROM changed) OR s.customer_id NOT IN (SELECT customer_id FROM cur))),
sides AS (
    SELECT plan_tier, customer_id, 'b' AS side FROM before
    UNION ALL SELECT plan_tier, customer_id, 'a' FROM after)
SELECT plan_tier, count(*) FILTER (WHERE side = 'b') AS customers_before, count(*) FILTER (WHERE side = 'a') AS customers_after
FROM sides GROUP BY plan_tier
