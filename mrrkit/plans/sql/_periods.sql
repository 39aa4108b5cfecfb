accepted AS (
  SELECT c.* FROM contracts c
  WHERE c.status IN ('activated', 'expired')
    AND EXISTS (SELECT 1 FROM contract_records r WHERE r.contract_id = c.contract_id AND r.is_deleted = false)
    AND EXISTS (SELECT 1 FROM crm_accounts a WHERE a.account_id = c.account_id)
),
dated AS (
  SELECT contract_id, account_id, subscription_id,
         COALESCE(contract_effective_date, start_date) AS effective_date,
         CAST(COALESCE(contract_effective_date, start_date)
              + to_months(CAST(round(contract_term) AS INTEGER)) AS DATE) - 1 AS end_date
  FROM accepted
),
contract_subs AS (
  SELECT contract_id, subscription_id, effective_date, end_date FROM dated WHERE subscription_id IS NOT NULL
  UNION ALL
  SELECT DISTINCT d.contract_id, l.subscription_id, d.effective_date, d.end_date
  FROM dated d JOIN crm_subscription_links l ON l.account_id = d.account_id
  WHERE d.subscription_id IS NULL AND l.subscription_id IS NOT NULL
),
shortest AS (
  SELECT subscription_id, effective_date, MIN(end_date) AS end_date FROM contract_subs GROUP BY ALL
),
cur_subs AS (
  SELECT * FROM subscription_history
  WHERE is_current AND livemode AND status <> 'incomplete_expired'
),
capped AS (
  SELECT s.subscription_id, s.effective_date, s.end_date,
         CASE WHEN v.ended_at IS NULL THEN s.end_date
              WHEN s.end_date IS NULL THEN NULL
              ELSE LEAST(s.end_date, CAST(timezone('UTC', v.ended_at) AS DATE)) END AS capped_end
  FROM shortest s LEFT JOIN cur_subs v ON v.subscription_id = s.subscription_id
),
periods AS (
  SELECT subscription_id, MIN(effective_date) AS first_contracted_date,
         MAX(capped_end) AS last_contracted_date
  FROM capped GROUP BY subscription_id
)
