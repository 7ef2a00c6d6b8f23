-- uses: executions, calls
WITH raw AS (
    SELECT destination AS address, count(*) AS n, rank() OVER (ORDER BY n DESC) AS raw_rank
    FROM executions WHERE recent AND NOT to_zero GROUP BY destination
), unpacked AS (
    SELECT target AS address, count(*) AS n, rank() OVER (ORDER BY n DESC) AS unpacked_rank
    FROM calls WHERE recent GROUP BY target
)
SELECT address, coalesce(raw.n, 0) AS raw_count, coalesce(unpacked.n, 0) AS unpacked_count, raw_rank, unpacked_rank
FROM raw FULL JOIN unpacked USING (address)
