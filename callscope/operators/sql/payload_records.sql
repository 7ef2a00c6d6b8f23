-- The complete records of every bare payload.
-- uses: envelopes
WITH RECURSIVE walk(payload_id, call_number, size, piece, rest) AS (
    SELECT payload_id, 0, 0::BIGINT, '', packed FROM envelopes WHERE ok
    UNION ALL
    SELECT payload_id, call_number + 1,
           170 + 2 * TRY_CAST('0x' || rest[107:170] AS INTEGER)::BIGINT AS next_size,
           rest[:next_size], rest[next_size + 1:]
    FROM walk WHERE next_size <= length(rest)
)
SELECT payload_id, call_number, piece FROM walk WHERE call_number > 0
