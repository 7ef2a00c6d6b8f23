-- uses: calls
SELECT wallet, tx_hash, block_time, call_number, target FROM calls WHERE batched
