-- The ten arguments of each transaction and export line in which they are sound, and their canonical form.
-- uses: transaction_heads, export_heads
WITH inputs AS (
    SELECT 'transactions' AS origin, row_id AS id, digits FROM transaction_heads
    UNION ALL
    SELECT 'exports', line_id, digits FROM export_heads
), strings AS (
    SELECT *, 8 + 2 * TRY_CAST('0x' || digits[word_at:word_at + 63] AS INTEGER)::BIGINT AS start,
           2 * TRY_CAST('0x' || digits[start + 1:start + 64] AS INTEGER)::BIGINT AS size,
           start + 64 + (size + 63) // 64 * 64 AS finish
    FROM (SELECT *, unnest([137, 585]) AS word_at FROM inputs)
    WHERE regexp_matches(digits, '^6a7612020{24}.{168}0{62}.{194}0{24}.{40}0{24}')
), sound AS (
    SELECT origin, id, digits, list(digits[start + 65:start + 64 + size] ORDER BY word_at) AS contents,
           list(digits[start + 1:finish] ORDER BY word_at) AS encoded
    FROM strings
    WHERE start >= 648 AND finish <= length(digits) AND trim(digits[start + 65 + size:finish], '0') = ''
    GROUP BY ALL HAVING count(*) = 2
)
SELECT origin, id, [digits[9 + 64 * i:72 + 64 * i] FOR i IN range(10)] AS words,
       ('0x' || words[4])::INTEGER AS operation, contents[1] AS sent, contents[2] AS signatures,
       digits[:136] || printf('%064x', 320) || digits[201:584] || printf('%064x', 320 + length(encoded[1]) // 2)
           || encoded[1] || encoded[2] AS canonical
FROM sound
