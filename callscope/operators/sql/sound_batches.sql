-- The executions whose input is a sound batch, whatever their destination, with their number of records.
-- uses: executions, packed_pieces
SELECT executions.*, coalesce(pieces, 0) AS records
FROM executions
LEFT JOIN (SELECT row_id, count(*) AS pieces, bool_or(stub) AS stub FROM packed_pieces GROUP BY ALL)
    USING (row_id)
WHERE packed IS NOT NULL AND stub IS NOT TRUE
