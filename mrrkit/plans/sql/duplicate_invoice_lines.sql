WITH d AS (SELECT DISTINCT * FROM invoice_lines)
SELECT a.line_id, a.copies, b.distinct_rows, a.first_synced_at, a.last_synced_at FROM (
  SELECT line_id, COUNT(*) AS copies, MIN(synced_at) AS first_synced_at, MAX(synced_at) AS last_synced_at
  FROM invoice_lines GROUP BY line_id HAVING COUNT(*) > 1) a
JOIN (SELECT line_id, COUNT(*) AS distinct_rows FROM d GROUP BY line_id) b ON a.line_id = b.line_id
