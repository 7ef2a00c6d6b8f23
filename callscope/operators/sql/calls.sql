-- Every direct and batched call.
-- uses: executions, packed_pieces, sound_batches
SELECT row_id, wallet, tx_hash, block_date, block_time, recent, batched, 0 AS call_number,
       destination AS target, NULL AS operation, value, data
FROM executions WHERE NOT batched AND NOT to_zero
UNION ALL
SELECT row_id, wallet, tx_hash, block_date, block_time, recent, batched, call_number, '0x' || piece[3:42],
       if(complete, piece[1:2], NULL), if(complete, piece[43:106], NULL), if(complete, piece[171:], NULL)
FROM sound_batches JOIN packed_pieces USING (row_id) WHERE batched
