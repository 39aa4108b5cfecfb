WITH {{periods}}
SELECT DISTINCT contract_id, subscription_id, effective_date, end_date FROM contract_subs
