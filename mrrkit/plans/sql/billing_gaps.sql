WITH {{ledger_lines}},
charges AS (SELECT * FROM ledger WHERE type = 'subscription' AND amount > 0),
versions AS (
    SELECT subscription_id, customer_id, ended_at, row_number() OVER (PARTITION BY subscription_id ORDER BY valid_from DESC) AS place
    FROM subscription_history WHERE is_current AND livemode AND status <> 'incomplete_expired'),
running AS (
    SELECT v.subscription_id, v.customer_id, min(c.first_day) AS born,
        least(DATE '2024-12-31', coalesce((v.ended_at AT TIME ZONE 'UTC')::DATE - 1, DATE '2024-12-31')) AS last_day
    FROM versions v JOIN charges c USING (subscription_id) WHERE place = 1 GROUP BY ALL),
open_days AS (
    SELECT subscription_id, customer_id, unnest(generate_series(born, last_day, INTERVAL 1 DAY))::DATE AS day FROM running),
billed_days AS (SELECT DISTINCT subscription_id, first_day + unnest(range(days))::INTEGER AS day FROM charges),
missed AS (
    SELECT *, day - (row_number() OVER (PARTITION BY subscription_id ORDER BY day))::INTEGER AS run
    FROM open_days ANTI JOIN billed_days USING (subscription_id, day)),
gaps AS (
    SELECT subscription_id, customer_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS days FROM missed
    GROUP BY subscription_id, customer_id, run)
SELECT g.subscription_id, g.customer_id, g.gap_start, g.gap_end, g.days, g.days * sum(c.amount / c.days) AS missed_amount
FROM gaps g JOIN charges c
  ON c.subscription_id = g.subscription_id AND c.first_day < g.gap_start AND c.first_day + c.days::INTEGER >= g.gap_start
GROUP BY g.subscription_id, g.customer_id, g.gap_start, g.gap_end, g.days
