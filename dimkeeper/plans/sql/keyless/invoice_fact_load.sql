WITH billed AS (
  SELECT DISTINCT ON (invoice_id) * FROM invoices
), matched AS (
  SELECT b.invoice_id, d.customer_key, d.valid_from,
         row_number() OVER (PARTITION BY b.invoice_id ORDER BY d.valid_from DESC, d.customer_key DESC) AS n
  FROM billed b JOIN dim_customer_scd2 d
    ON d.customer_id = b.customer_id AND d.valid_from <= b.issued_at AND (d.valid_to IS NULL OR b.issued_at < d.valid_to)
)
SELECT b.invoice_id, m.customer_key, b.customer_id, b.issued_at, b.amount_cents, b.currency,
       m.valid_from AS version_from, m.invoice_id IS NULL AS is_placeholder
FROM billed b LEFT JOIN matched m ON m.invoice_id = b.invoice_id AND m.n = 1
