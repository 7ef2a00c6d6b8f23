-- Every export line, with its data if its head is sound and its packed bytes if that is a sound multiSend.
SELECT line_id, tx_hash, coalesce(starts_with(input, '0x6a761202'), false) AS is_exec,
       CASE WHEN is_exec AND regexp_full_match(input, '0x([0-9a-fA-F]{2})*') THEN lower(input[3:]) END AS digits,
       8 + 2 * TRY_CAST('0x' || digits[137:200] AS INTEGER)::BIGINT AS data_at,
       2 * TRY_CAST('0x' || digits[data_at + 1:data_at + 64] AS INTEGER)::BIGINT AS data_size,
       data_at + 64 + (data_size + 63) // 64 * 64 AS data_end,
       CASE WHEN regexp_matches(digits, '^6a7612020{24}') AND data_at >= 200 AND data_end <= length(digits)
             AND trim(digits[data_at + 65 + data_size:data_end], '0') = ''
            THEN digits[data_at + 65:data_at + 64 + data_size] END AS data,
       8 + 2 * TRY_CAST('0x' || data[9:72] AS INTEGER)::BIGINT AS packed_at,
       2 * TRY_CAST('0x' || data[packed_at + 1:packed_at + 64] AS INTEGER)::BIGINT AS packed_size,
       packed_at + 64 + (packed_size + 63) // 64 * 64 AS packed_end,
       CASE WHEN data LIKE '8d80ff0a%' AND packed_at >= 72 AND packed_end <= length(data)
             AND trim(data[packed_at + 65 + packed_size:packed_end], '0') = ''
            THEN data[packed_at + 65:packed_at + 64 + packed_size] END AS packed
FROM transaction_exports
