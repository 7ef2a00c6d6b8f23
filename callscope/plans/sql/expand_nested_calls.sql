-- A row with packed bytes in `rest` is no call but a cursor, which gives one record and the next cursor.
-- uses: executions
WITH RECURSIVE tree(row_id, parent, place, depth, target, data, rest) AS (
    SELECT row_id, '', 0, 0, destination, data, NULL::VARCHAR FROM executions WHERE data IS NOT NULL
    UNION ALL
    SELECT row_id, unnest(steps, recursive := true)
    FROM (
        SELECT row_id, data LIKE '8d80ff0a%' AS is_batch,
               CASE WHEN is_batch THEN 72 WHEN regexp_matches(data, '^6a7612020{24}') THEN 200 END AS words_end,
               8 + 2 * TRY_CAST('0x' || data[words_end - 63:words_end] AS INTEGER)::BIGINT AS start,
               2 * TRY_CAST('0x' || data[start + 1:start + 64] AS INTEGER)::BIGINT AS size,
               start + 64 + (size + 63) // 64 * 64 AS finish,
               CASE WHEN start >= words_end AND finish <= length(data)
                     AND trim(data[start + 65 + size:finish], '0') = ''
                    THEN data[start + 65:start + 64 + size] END AS inside,
               170 + 2 * TRY_CAST('0x' || rest[107:170] AS INTEGER)::BIGINT AS record_end,
               CASE WHEN rest <> '' THEN [
                        {a: parent, b: place, c: depth, d: '0x' || rest[3:42],
                         e: if(record_end <= length(rest), rest[171:record_end], NULL), f: NULL},
                        {a: parent, b: place + 1, c: depth, d: NULL, e: NULL, f: rest[record_end + 1:]}]
                    WHEN inside IS NOT NULL THEN [
                        {a: parent || place || '.', b: 1, c: depth + 1, d: if(is_batch, NULL, '0x' || data[33:72]),
                         e: if(is_batch, NULL, inside), f: if(is_batch, inside, NULL)}] END AS steps
        FROM tree
    )
), found AS (
    SELECT row_id, parent, parent || place AS path, depth, target FROM tree WHERE target IS NOT NULL
), kept AS (
    SELECT found.* FROM found
    ANTI JOIN (SELECT * FROM found WHERE length(target) < 42) AS stubs
        ON stubs.row_id = found.row_id AND starts_with(found.path, stubs.parent)
)
SELECT wallet, tx_hash, path, depth, target,
       NOT EXISTS (FROM kept AS child WHERE child.row_id = kept.row_id AND child.parent = kept.path || '.') AS is_leaf
FROM kept JOIN executions USING (row_id)
