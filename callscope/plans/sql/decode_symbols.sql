WITH read AS (
    SELECT *, hex(return_data) AS digits, 2 * TRY_CAST('0x' || digits[:64] AS INTEGER)::BIGINT AS start,
           2 * TRY_CAST('0x' || digits[start + 1:start + 64] AS INTEGER)::BIGINT AS size,
           start + 64 + (size + 63) // 64 * 64 AS finish
    FROM symbol_responses
)
SELECT lookup_id, lower(address) AS address,
       CASE WHEN request_error IS NULL AND start >= 64 AND finish <= length(digits)
             AND trim(digits[start + 65 + size:finish], '0') = ''
            THEN TRY(decode(unhex(digits[start + 65:start + 64 + size]))) END AS symbol
FROM read
