-- uses: executions
WITH marked AS (
    SELECT wallet, block_time, destination,
           block_time > lag(block_time) OVER (PARTITION BY wallet ORDER BY block_time) + INTERVAL 30 MINUTES AS opens
    FROM executions
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY wallet ORDER BY block_time) AS session FROM marked
)
SELECT wallet, min(block_time) AS first_time, max(block_time) AS last_time, count(*) AS transactions,
       count(DISTINCT destination) AS destinations
FROM numbered GROUP BY wallet, session
