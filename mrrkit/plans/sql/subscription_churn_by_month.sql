WITH cur AS (
  SELECT * FROM subscription_history WHERE is_current AND livemode AND status <> 'incomplete_expired'
), latest AS (
  SELECT * FROM cur QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY valid_from DESC) = 1
), ev AS (
  SELECT CAST(date_trunc('month', CAST(timezone('UTC', created) AS DATE)) AS DATE) AS month, 1 AS s, 0 AS e FROM latest
  UNION ALL
  SELECT CAST(date_trunc('month', CAST(timezone('UTC', ended_at) AS DATE)) AS DATE), 0, 1 FROM latest WHERE ended_at IS NOT NULL
)
SELECT month, SUM(s) AS started, SUM(e) AS ended FROM ev GROUP BY month
