SELECT c.contract_id, c.account_id, c.subscription_id FROM contracts c
WHERE c.status IN ('activated', 'expired') AND c.subscription_id IS NOT NULL
  AND EXISTS (SELECT 1 FROM contract_records r WHERE r.contract_id = c.contract_id AND r.is_deleted = false)
  AND NOT EXISTS (SELECT 1 FROM subscription_history h WHERE h.subscription_id = c.subscription_id)
