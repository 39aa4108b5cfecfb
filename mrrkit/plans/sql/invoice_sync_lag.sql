SELECT CAST(date_trunc('month', CAST(timezone('UTC', period_start) AS DATE)) AS DATE) AS period_month,
       COUNT(*) AS lines,
       COUNT(CASE WHEN epoch_us(synced_at) - epoch_us(period_start) > 30 * 86400000000 THEN 1 END) AS late_lines,
       MAX(CAST(trunc((epoch_us(synced_at) - epoch_us(period_start)) / 86400000000.0) AS BIGINT)) AS max_lag_days
FROM invoice_lines GROUP BY 1
