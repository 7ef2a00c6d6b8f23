-- uses: enrich_contract_info
SELECT * FROM enrich_contract_info WHERE contract_type IS DISTINCT FROM 'ERC20 Token'
