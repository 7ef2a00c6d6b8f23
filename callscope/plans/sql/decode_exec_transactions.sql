-- uses: transaction_heads, exec_arguments
WITH decoded AS (
    SELECT *, [list_reduce([bit::BIGNUM FOR bit IN string_split('0' || ltrim(unhex(word)::BIT::VARCHAR, '0'), '')],
                           lambda total, bit: total + total + bit)::VARCHAR
               FOR word IN [words[2], words[5], words[6], words[7]]] AS amounts
    FROM exec_arguments WHERE origin = 'transactions'
)
SELECT wallet, tx_hash,
       CASE WHEN id IS NULL THEN if(digits LIKE '6a761202%', 'decode_error', 'not_exec') END AS reason_code,
       '0x' || words[1][25:] AS to_address, amounts[1] AS value_wei,
       TRY_CAST(value_wei AS DECIMAL(38, 0)) AS value_decimal, '0x' || sent AS data, operation,
       CASE WHEN operation = 0 THEN 'CALL' WHEN operation > 0 THEN 'DELEGATE_CALL' END AS operation_name,
       amounts[2] AS safe_tx_gas, amounts[3] AS base_gas, amounts[4] AS gas_price,
       '0x' || words[8][25:] AS gas_token, '0x' || words[9][25:] AS refund_receiver,
       '0x' || signatures AS signatures
FROM transaction_heads LEFT JOIN decoded ON id = row_id
