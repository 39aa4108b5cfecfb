WITH {{periods}}
SELECT subscription_id, effective_date, end_date FROM shortest
