-- The packed bytes of each execution, cut into records, with a stub as a last piece.
-- uses: executions
WITH RECURSIVE walk(row_id, call_number, size, piece, rest) AS (
    SELECT row_id, 0, 0::BIGINT, '', packed FROM executions WHERE packed IS NOT NULL
    UNION ALL
    SELECT row_id, call_number + 1,
           170 + 2 * coalesce(TRY_CAST('0x' || rest[107:170] AS INTEGER), 1000000000)::BIGINT AS next_size,
           rest[:next_size], rest[next_size + 1:]
    FROM walk WHERE rest <> ''
)
SELECT row_id, call_number, piece, length(piece) = size AS complete, length(piece) < 42 AS stub
FROM walk WHERE call_number > 0
