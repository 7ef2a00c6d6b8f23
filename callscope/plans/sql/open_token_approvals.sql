-- uses: calls
WITH latest AS (
    SELECT wallet, target AS token, '0x' || data[33:72] AS spender, data[73:136] AS word, block_time
    FROM calls WHERE regexp_matches(data, '^095ea7b30{24}.{104}')
    QUALIFY row_number() OVER (PARTITION BY wallet, token, spender
                               ORDER BY block_time DESC, tx_hash DESC, call_number DESC, word DESC) = 1
)
SELECT wallet, token, spender,
       list_reduce([bit::BIGNUM FOR bit IN string_split('0' || ltrim(unhex(word)::BIT::VARCHAR, '0'), '')],
                   lambda total, bit: total + total + bit)::VARCHAR AS amount,
       word = repeat('f', 64) AS unlimited, block_time AS approved_at
FROM latest WHERE trim(word, '0') <> ''
