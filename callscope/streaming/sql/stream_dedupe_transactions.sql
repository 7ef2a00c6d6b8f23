SELECT '0x' || lower(hex(address)) AS address, '0x' || lower(hex(tx_hash)) AS tx_hash, block_date,
       timezone('UTC', block_time) AS block_time, method, success, octet_length(input) AS input_bytes
FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM wallet_transactions)
