SELECT line_id, invoice_id, amount, currency, price_id, plan, period_start, period_end FROM invoice_lines
WHERE type = 'subscription' AND amount > 0 AND livemode
