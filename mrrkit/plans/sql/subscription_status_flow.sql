WITH versions AS (
    SELECT *, lag(status) OVER v AS before, row_number() OVER v AS place FROM subscription_history WHERE livemode
    WINDOW v AS (PARTITION BY subscription_id ORDER BY valid_from)),
stays AS (
    SELECT *, lag(valid_from) OVER (PARTITION BY subscription_id ORDER BY valid_from) AS since
    FROM versions WHERE place = 1 OR status IS DISTINCT FROM before)
SELECT date_trunc('month', valid_from AT TIME ZONE 'UTC')::DATE AS month, before AS from_status, status AS to_status, count(*) AS changes,
    avg((epoch_us(valid_from) - epoch_us(since)) / 86400e6) AS avg_days
FROM stays WHERE place > 1 GROUP BY ALL
