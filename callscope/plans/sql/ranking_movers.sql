-- uses: calls
WITH counted AS (
    SELECT target, count(*) FILTER (recent) AS current_calls, count(*) FILTER (NOT recent) AS previous_calls,
           row_number() OVER (ORDER BY current_calls DESC, target)::INTEGER AS now,
           row_number() OVER (ORDER BY previous_calls DESC, target)::INTEGER AS before
    FROM calls
    WHERE block_time >= TIMESTAMP '2025-05-01 12:00:00' AND block_time < TIMESTAMP '2025-06-30 12:00:00'
    GROUP BY target
)
SELECT target, current_calls, previous_calls, if(current_calls > 0 AND now <= 100, now, NULL) AS current_rank,
       if(previous_calls > 0 AND before <= 100, before, NULL) AS previous_rank,
       CASE WHEN previous_rank IS NULL THEN 'entered' WHEN current_rank IS NULL THEN 'left'
            ELSE 'stayed' END AS movement
FROM counted WHERE coalesce(current_rank, previous_rank) IS NOT NULL
