-- uses: executions, sound_batches
SELECT date_trunc('month', block_date)::DATE AS month, destination, batched AS listed, count(*) AS transactions,
       count(records) AS sound_batches, coalesce(sum(records), 0)::BIGINT AS inner_calls,
       count(DISTINCT wallet) AS unique_wallets, count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM executions LEFT JOIN (SELECT row_id, records FROM sound_batches) USING (row_id)
WHERE batched OR records IS NOT NULL GROUP BY 1, 2, 3
