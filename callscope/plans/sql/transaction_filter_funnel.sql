-- uses: transaction_heads, executions, sound_batches
WITH judged AS (
    SELECT date_trunc('month', feed.block_date)::DATE AS month, records,
           CASE WHEN feed.method IS DISTINCT FROM 'execTransaction' THEN 'other_method'
                WHEN feed.success IS NOT TRUE THEN 'unsuccessful'
                WHEN executions.row_id IS NULL THEN 'short_input'
                WHEN executions.to_zero THEN 'zero_destination'
                WHEN NOT executions.batched THEN 'direct'
                WHEN records IS NULL THEN 'bad_batch' WHEN records = 0 THEN 'empty_batch' ELSE 'batch' END AS outcome
    FROM transaction_heads AS feed LEFT JOIN executions USING (row_id) LEFT JOIN sound_batches USING (row_id)
)
SELECT month, outcome, count(*) AS row_count,
       sum(CASE outcome WHEN 'direct' THEN 1 WHEN 'batch' THEN records ELSE 0 END)::BIGINT AS calls
FROM judged GROUP BY ALL
