-- uses: sound_batches
SELECT wallet, tx_hash, block_time, records AS call_count, length(digits) // 2 AS input_bytes
FROM sound_batches WHERE batched
