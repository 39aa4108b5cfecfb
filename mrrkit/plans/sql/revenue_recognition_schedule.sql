WITH {{ledger_lines}},
covered AS (
    SELECT line_id, currency, amount, days, date_trunc('month', first_day + k::INTEGER)::DATE AS month, count(*) AS n
    FROM (SELECT *, unnest(range(days)) AS k FROM ledger) GROUP BY ALL),
so_far AS (SELECT *, sum(n) OVER (PARTITION BY line_id ORDER BY month) AS done FROM covered),
units AS (SELECT *, sign(amount) * ((2 * abs(amount)::HUGEINT * done + days) // (2 * days)) AS earned FROM so_far),
parts AS (
    SELECT currency, month, 0 AS billed, earned - lag(earned, 1, 0) OVER (PARTITION BY line_id ORDER BY month) AS recognised FROM units
    UNION ALL
    SELECT currency, date_trunc('month', billed_at AT TIME ZONE 'UTC')::DATE, amount, 0 FROM ledger),
grid AS (
    SELECT currency, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM parts GROUP BY currency),
monthly AS (
    SELECT g.currency, g.month, coalesce(sum(billed), 0)::BIGINT AS billed, coalesce(sum(recognised), 0)::BIGINT AS recognised
    FROM grid g LEFT JOIN parts p ON p.currency = g.currency AND p.month = g.month GROUP BY ALL)
SELECT *, (sum(billed - recognised) OVER (PARTITION BY currency ORDER BY month))::BIGINT AS deferred FROM monthly
