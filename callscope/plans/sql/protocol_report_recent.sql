-- uses: enrich_contract_info, custom_labels
SELECT address, amount_of_times_interacted_with, custom_label, label, contract_type, NULL::VARCHAR AS token_symbol
FROM (SELECT * FROM enrich_contract_info ORDER BY amount_of_times_interacted_with DESC, address LIMIT 100)
LEFT JOIN custom_labels USING (address)
WHERE contract_type <> 'ERC20 Token'
