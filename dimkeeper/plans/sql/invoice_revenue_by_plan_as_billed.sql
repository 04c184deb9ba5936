WITH inv AS (SELECT DISTINCT ON (invoice_id) * FROM invoices ORDER BY invoice_id),
hit AS (
    SELECT i.invoice_id, i.issued_at, i.currency, i.amount_cents, d.plan_tier,
           row_number() OVER (PARTITION BY i.invoice_id ORDER BY d.valid_from DESC NULLS LAST, d.customer_key DESC NULLS LAST) AS rn
    FROM inv i LEFT JOIN dim_customer_scd2 d
      ON d.customer_id = i.customer_id AND d.valid_from <= i.issued_at AND (d.valid_to IS NULL OR i.issued_at < d.valid_to))
SELECT strftime(issued_at, '%Y-%m') AS month, currency, plan_tier, count(*) AS invoices, CAST(sum(amount_cents) AS BIGINT) AS amount_cents
FROM hit WHERE rn = 1
GROUP BY 1, 2, 3
