-- uses: calls
WITH steps AS (
    SELECT row_id, if(length(data) >= 8, data[:8], 'none') AS from_step,
           lead(from_step) OVER (PARTITION BY row_id ORDER BY call_number) AS to_step
    FROM calls WHERE batched AND data IS NOT NULL
)
SELECT from_step, to_step, count(*) AS transitions, count(DISTINCT row_id) AS batches,
       count(*) / sum(count(*)) OVER (PARTITION BY from_step) AS share
FROM steps WHERE to_step IS NOT NULL GROUP BY from_step, to_step
