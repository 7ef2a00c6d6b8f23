-- uses: combined_interactions, contract_info
SELECT address, amount_of_times_interacted_with, coalesce(label, 'API Request Error') AS label,
       coalesce(contract_type, 'API Request Error') AS contract_type
FROM combined_interactions LEFT JOIN contract_info USING (address)
