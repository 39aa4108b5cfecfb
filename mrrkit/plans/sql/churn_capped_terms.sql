WITH {{periods}}
SELECT subscription_id, effective_date, end_date, capped_end FROM capped
