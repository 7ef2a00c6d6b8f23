-- uses: enrich_contract_info, decode_symbols
SELECT enrich_contract_info.*,
       if(contract_type = 'ERC20 Token', coalesce(symbol, 'Symbol not found'), 'N/A') AS token_symbol
FROM enrich_contract_info
LEFT JOIN (SELECT * FROM decode_symbols QUALIFY lookup_id = max(lookup_id) OVER (PARTITION BY address))
    USING (address)
