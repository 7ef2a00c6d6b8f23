-- uses: top_contracts_all_time, contract_info, custom_labels
SELECT ranked.*, coalesce(label, 'API Request Error') AS label,
       coalesce(contract_type, 'API Request Error') AS contract_type, NULL::VARCHAR AS token_symbol, custom_label
FROM top_contracts_all_time AS ranked
LEFT JOIN contract_info ON contract_info.address = lower(destination_contract)
LEFT JOIN custom_labels ON custom_labels.address = lower(destination_contract)
WHERE contract_info.contract_type IS DISTINCT FROM 'ERC20 Token'
