-- uses: envelopes, payload_records
WITH read AS (
    SELECT *, [list_reduce([bit::BIGNUM FOR bit IN string_split('0' || ltrim(unhex(word)::BIT::VARCHAR, '0'), '')],
                           lambda total, bit: total + total + bit)::VARCHAR
               FOR word IN [pointer_word, length_word]] AS numbers
    FROM envelopes
)
SELECT payload_id, CASE WHEN ok THEN 'ok' WHEN NOT ok THEN 'not_multisend' ELSE 'bad_hex' END AS status,
       length(digits) // 2 AS payload_length, numbers[1] AS data_offset, numbers[2] AS packed_length,
       '0x' || packed AS packed, if(ok, coalesce(records, 0), NULL) AS call_count
FROM read LEFT JOIN (SELECT payload_id, count(*) AS records FROM payload_records GROUP BY ALL) USING (payload_id)
