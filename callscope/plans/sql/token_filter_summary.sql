-- uses: enrich_contract_info
SELECT count(*) AS initial_rows, count(*) FILTER (contract_type = 'ERC20 Token') AS removed_rows,
       initial_rows - removed_rows AS final_rows
FROM enrich_contract_info
