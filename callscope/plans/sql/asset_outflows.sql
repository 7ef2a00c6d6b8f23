-- uses: calls
WITH transfers AS (
    SELECT 'native' AS asset, wallet, target AS recipient, value AS word FROM calls WHERE trim(value, '0') <> ''
    UNION ALL
    SELECT target, wallet, '0x' || data[33:72], data[73:136] FROM calls
    WHERE regexp_matches(data, '^a9059cbb0{24}.{104}')
), valued AS (
    SELECT *, list_reduce([bit::BIGNUM FOR bit IN string_split('0' || ltrim(unhex(word)::BIT::VARCHAR, '0'), '')],
                          lambda total, bit: total + total + bit) AS amount
    FROM transfers
)
SELECT asset, count(*) AS transfers, count(DISTINCT wallet) AS senders, count(DISTINCT recipient) AS recipients,
       sum(amount)::VARCHAR AS total_amount, arg_max(amount::VARCHAR, word) AS max_amount
FROM valued GROUP BY ALL
