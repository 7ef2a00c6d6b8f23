-- uses: replies
SELECT lookup_id, address, failure, status, error_text, contract_name, implementation_text AS implementation, abi
FROM replies
