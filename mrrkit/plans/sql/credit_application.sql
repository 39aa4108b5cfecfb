WITH {{ledger_lines}},
placed AS (
    SELECT *, sum(abs(amount)) OVER (PARTITION BY subscription_id, currency, amount < 0 ORDER BY billed_at, line_id) AS upto
    FROM ledger WHERE amount <> 0),
credits AS (SELECT *, upto - abs(amount) AS since FROM placed WHERE amount < 0),
charges AS (SELECT *, upto - amount AS since FROM placed WHERE amount > 0),
met AS (
    SELECT c.subscription_id, c.currency, c.line_id AS credit_line_id, h.line_id AS charge_line_id,
        (least(c.upto, h.upto) - greatest(c.since, h.since))::BIGINT AS applied
    FROM credits c JOIN charges h
      ON h.subscription_id = c.subscription_id AND h.currency = c.currency AND h.since < c.upto AND h.upto > c.since)
SELECT * FROM met
UNION ALL
SELECT c.subscription_id, c.currency, c.line_id, NULL, (abs(c.amount) - coalesce(sum(m.applied), 0))::BIGINT
FROM credits c LEFT JOIN met m ON m.credit_line_id = c.line_id
GROUP BY c.subscription_id, c.currency, c.line_id, c.amount HAVING abs(c.amount) > coalesce(sum(m.applied), 0)
