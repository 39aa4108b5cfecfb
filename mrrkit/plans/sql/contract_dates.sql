SELECT contract_id, COALESCE(contract_effective_date, start_date) AS effective_date,
       CAST(COALESCE(contract_effective_date, start_date) + to_months(CAST(round(contract_term) AS INTEGER)) AS DATE) - 1
         AS end_date
FROM contracts
