SELECT invoice_id, subscription_id, customer_id, status, currency, created_at FROM invoices
WHERE subscription_id IS NOT NULL AND status IN ('paid', 'open', 'uncollecible')
