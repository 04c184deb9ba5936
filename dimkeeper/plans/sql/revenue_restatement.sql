WITH billed AS (
  SELECT DISTINCT ON (invoice_id) invoice_id, customer_id, issued_at, amount_cents, currency FROM invoices
), seen AS (
  SELECT b.invoice_id,
         arg_max(struct_pack(p := o.plan_tier), struct_pack(a := o.observed_at, b := o.observation_id)).p AS restated,
         (arg_max(struct_pack(p := o.plan_tier), struct_pack(a := o.observed_at, b := o.observation_id))
           FILTER (o.ingested_at < date_trunc('month', b.issued_at) + INTERVAL 1 MONTH)).p AS published
  FROM billed b JOIN customer_observations o ON o.customer_id = b.customer_id AND o.observed_at <= b.issued_at
  GROUP BY b.invoice_id
), sides AS (
  SELECT issued_at, currency, published AS plan_tier, amount_cents AS published, 0 AS restated FROM billed LEFT JOIN seen USING (invoice_id)
  UNION ALL
  SELECT issued_at, currency, restated, 0, amount_cents FROM billed LEFT JOIN seen USING (invoice_id)
)
SELECT strftime(issued_at, '%Y-%m') AS month, currency, plan_tier,
       sum(published)::BIGINT AS published_cents, sum(restated)::BIGINT AS restated_cents
FROM sides GROUP BY ALL
