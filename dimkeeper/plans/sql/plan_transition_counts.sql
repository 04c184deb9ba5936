WITH p AS (
    SELECT lag(plan_tier) OVER w AS from_plan, plan_tier AS to_plan,
           row_number() OVER w AS rn
    FROM dim_customer_scd2 WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from, customer_key)),
t AS (SELECT from_plan, to_plan, count(*) AS transitions FROM p WHERE rn > 1 AND from_plan IS DISTINCT FROM to_plan GROUP BY 1, 2)
SELECT t.from_plan, t.to_plan,
       CASE WHEN a.tier_rank IS NULL OR b.tier_rank IS NULL THEN 'other'
            WHEN b.tier_rank > a.tier_rank THEN 'upgrade'
            WHEN b.tier_rank < a.tier_rank THEN 'downgrade'
            ELSE 'other' END AS direction,
       t.transitions
FROM t LEFT JOIN plan_tiers a ON a.plan_tier = t.from_plan LEFT JOIN plan_tiers b ON b.plan_tier = t.to_plan
