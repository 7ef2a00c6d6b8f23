-- uses: executions
SELECT wallet AS address, tx_hash, block_date, block_time, method, success, '0x' || digits AS input, loaded_at
FROM executions WHERE recent AND batched
