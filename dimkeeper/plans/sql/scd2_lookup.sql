SELECT i.invoice_id, i.customer_id, i.issued_at, i.amount_cents, d.customer_key, d.city, d.plan_tier, d.account_status
FROM invoices i LEFT JOIN dim_customer_scd2 d
  ON d.customer_id = i.customer_id AND d.valid_from <= i.issued_at AND (d.valid_to IS NULL OR i.issued_at < d.valid_to)
