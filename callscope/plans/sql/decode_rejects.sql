-- uses: export_batches
WITH judged AS (
    SELECT line_id, tx_hash, data,
           CASE WHEN NOT is_exec THEN ['not_exec', 'no input, or another selector']
                WHEN digits IS NULL THEN ['decode_error', 'the input is not valid hex']
                WHEN data IS NULL THEN ['decode_error', 'the first three arguments are not sound']
                WHEN data NOT LIKE '8d80ff0a%' THEN ['not_multisend', 'the data argument is another call']
                WHEN packed IS NULL THEN ['decode_error', 'the multiSend argument is not sound']
                WHEN records IS NULL THEN ['decode_error', 'the packed bytes end inside an address']
                WHEN records = 0 THEN ['empty_batch', 'the batch has no records'] END AS verdict
    FROM export_batches
)
SELECT line_id, tx_hash AS hash, verdict[1] AS reason_code,
       CASE reason_code WHEN 'not_exec' THEN 'Input is not a valid execTransaction call.'
            WHEN 'not_multisend' THEN 'Nested call is not a multiSend. Actual selector: 0x' || data[:8]
            WHEN 'decode_error' THEN 'A decoding error occurred' END AS reason,
       verdict[2] AS detail
FROM judged WHERE verdict IS NOT NULL
