-- uses: current_replies
WITH RECURSIVE walk(start, reached, passed) AS (
    SELECT address, implementation, [address] FROM current_replies WHERE implementation IS NOT NULL
    UNION ALL
    SELECT start, implementation, list_append(passed, reached)
    FROM walk JOIN current_replies ON address = reached
    WHERE implementation IS NOT NULL AND NOT list_contains(passed, reached)
)
SELECT start AS address,
       CASE WHEN list_contains(passed, reached) THEN 'cycle' WHEN item IS NULL THEN 'unknown'
            ELSE 'resolved' END AS outcome,
       if(outcome = 'cycle', NULL, reached) AS final_address,
       if(outcome = 'cycle', NULL, len(passed))::INTEGER AS hops
FROM walk LEFT JOIN current_replies ON current_replies.address = reached
QUALIFY len(passed) = max(len(passed)) OVER (PARTITION BY start)
