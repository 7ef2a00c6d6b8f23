-- uses: calls
SELECT block_date, target, count(*) FILTER (NOT batched) AS direct_calls,
       count(*) FILTER (batched) AS batched_calls, count(DISTINCT wallet) AS unique_wallets
FROM calls GROUP BY block_date, target
