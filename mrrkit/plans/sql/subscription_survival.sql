WITH versions AS (
    SELECT (created AT TIME ZONE 'UTC')::DATE AS born, (ended_at AT TIME ZONE 'UTC')::DATE AS ended,
        row_number() OVER (PARTITION BY subscription_id ORDER BY valid_from DESC) AS place
    FROM subscription_history WHERE is_current AND livemode AND status <> 'incomplete_expired'),
ages AS (
    SELECT ended, k AS age_months, (born + to_months(k))::DATE AS turns, (born + to_months(k + 1))::DATE AS next_turn
    FROM versions, (SELECT unnest(range(200))::INTEGER AS k) WHERE place = 1),
counts AS (
    SELECT year(turns)::INTEGER AS year, age_months, count(*) AS at_risk, count(*) FILTER (ended < next_turn) AS ended
    FROM ages WHERE (ended IS NULL OR ended >= turns) AND next_turn <= DATE '2024-12-31' GROUP BY ALL)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY year ORDER BY age_months) AS survival FROM counts
