-- uses: calls
SELECT target, count(*) FILTER (NOT batched) AS direct_calls, count(*) FILTER (batched) AS batched_calls,
       count(DISTINCT wallet) AS unique_wallets,
       unique_wallets - count(DISTINCT wallet) FILTER (NOT batched) AS batch_only_wallets,
       min(block_date) AS first_date, max(block_date) AS last_date
FROM calls GROUP BY target
