-- Every export line with the number of records in its batch, null unless the batch is sound.
-- uses: export_heads
WITH RECURSIVE walk(line_id, rest) AS (
    SELECT line_id, packed FROM export_heads WHERE packed IS NOT NULL
    UNION ALL
    SELECT line_id, rest[171 + 2 * TRY_CAST('0x' || rest[107:170] AS INTEGER)::BIGINT:] FROM walk WHERE rest <> ''
)
SELECT export_heads.*, records
FROM export_heads
LEFT JOIN (
    SELECT line_id, count(*) FILTER (rest <> '') AS records
    FROM walk GROUP BY ALL HAVING NOT bool_or(length(rest) BETWEEN 1 AND 40)
) USING (line_id)
