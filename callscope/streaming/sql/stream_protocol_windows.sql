-- uses: calls, memberships
WITH placed AS (
    SELECT (block_time::DATE - unnest(range(30))::INTEGER)::TIMESTAMP AS window_start, protocol, batched
    FROM calls JOIN memberships USING (target)
)
SELECT window_start, window_start + INTERVAL 30 DAYS AS window_end, protocol, count(*) AS calls,
       count(*) FILTER (batched) AS batched_calls
FROM placed GROUP BY window_start, protocol
