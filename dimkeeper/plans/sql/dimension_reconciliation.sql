WITH t2 AS (
    SELECT * FROM dim_customer_scd2 WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC, customer_key DESC) = 1),
ids AS (
    SELECT customer_id FROM dim_customer_current UNION SELECT customer_id FROM t2 UNION SELECT customer_id FROM dim_customer_scd3),
j AS (
    SELECT i.customer_id, c.customer_id IS NOT NULL AS in_c, t.customer_id IS NOT NULL AS in_t, d.customer_id IS NOT NULL AS in_d,
           c.city AS c1, t.city AS t1, d.city AS d1, c.plan_tier AS c2, t.plan_tier AS t2, d.plan_tier AS d2,
           c.account_status AS c3, t.account_status AS t3, d.account_status AS d3
    FROM ids i LEFT JOIN dim_customer_current c USING (customer_id) LEFT JOIN t2 t USING (customer_id) LEFT JOIN dim_customer_scd3 d USING (customer_id)),
v AS (
    SELECT customer_id, in_c, in_t, in_d, 'city' AS attribute, c1 AS c, t1 AS t, d1 AS d FROM j
    UNION ALL SELECT customer_id, in_c, in_t, in_d, 'plan_tier', c2, t2, d2 FROM j
    UNION ALL SELECT customer_id, in_c, in_t, in_d, 'account_status', c3, t3, d3 FROM j)
SELECT customer_id, attribute, c AS current_value, t AS type2_value, d AS type3_value FROM v
WHERE (in_c AND in_t AND c IS DISTINCT FROM t) OR (in_c AND in_d AND c IS DISTINCT FROM d) OR (in_t AND in_d AND t IS DISTINCT FROM d)
UNION ALL
SELECT customer_id, 'row', if(in_c, 'present', 'absent'), if(in_t, 'present', 'absent'), if(in_d, 'present', 'absent')
FROM j WHERE NOT (in_c AND in_t AND in_d)
