-- Every transaction in hex text, with the value and data of its head if that is sound.
WITH spelled AS (
    SELECT row_number() OVER () AS row_id, '0x' || lower(hex(address)) AS wallet,
           '0x' || lower(hex(tx_hash)) AS tx_hash, block_date, timezone('UTC', block_time) AS block_time,
           timezone('UTC', loaded_at) AS loaded_at, method, success, lower(hex(input)) AS digits
    FROM wallet_transactions
)
SELECT *, '0x' || digits[33:72] AS destination,
       8 + 2 * TRY_CAST('0x' || digits[137:200] AS INTEGER)::BIGINT AS data_at,
       2 * TRY_CAST('0x' || digits[data_at + 1:data_at + 64] AS INTEGER)::BIGINT AS data_size,
       data_at + 64 + (data_size + 63) // 64 * 64 AS data_end,
       CASE WHEN regexp_matches(digits, '^6a7612020{24}') AND data_at >= 200 AND data_end <= length(digits)
             AND trim(digits[data_at + 65 + data_size:data_end], '0') = ''
            THEN digits[data_at + 65:data_at + 64 + data_size] END AS data,
       CASE WHEN data IS NOT NULL THEN digits[73:136] END AS value
FROM spelled
