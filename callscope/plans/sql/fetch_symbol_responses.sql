-- uses: enrich_contract_info
SELECT report.address, '0x' || lower(hex(return_data)) AS return_data,
       if(lookup_id IS NULL, 'not found', request_error) AS request_error
FROM enrich_contract_info AS report
LEFT JOIN (
    SELECT * FROM symbol_responses QUALIFY lookup_id = max(lookup_id) OVER (PARTITION BY lower(address))
) AS answers ON lower(answers.address) = report.address
WHERE contract_type = 'ERC20 Token'
