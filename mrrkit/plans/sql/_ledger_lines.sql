latest AS (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY synced_at DESC NULLS LAST, livemode DESC NULLS LAST,
        invoice_id DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST, period_start DESC NULLS LAST,
        period_end DESC NULLS LAST, type DESC NULLS LAST) AS place
    FROM invoice_lines),
ledger AS (
    SELECT l.line_id, i.subscription_id, i.created_at AS billed_at, l.type, l.amount, upper(l.currency) AS currency,
        (l.period_start AT TIME ZONE 'UTC')::DATE AS first_day,
        greatest(1, coalesce((l.period_end AT TIME ZONE 'UTC')::DATE - (l.period_start AT TIME ZONE 'UTC')::DATE, 1)) AS days
    FROM latest l JOIN invoices i USING (invoice_id)
    WHERE l.place = 1 AND l.livemode AND l.amount IS NOT NULL
      AND i.subscription_id IS NOT NULL AND i.status IN ('paid', 'open', 'uncollecible'))
