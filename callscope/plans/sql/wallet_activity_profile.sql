-- uses: executions, calls
WITH set_ups AS (
    SELECT '0x' || lower(hex(address)) AS wallet, timezone('UTC', min(created_at)) AS created_at
    FROM wallets GROUP BY address
), acted AS (
    SELECT wallet, count(*) AS n, max(block_date) AS last_date FROM executions GROUP BY ALL
), called AS (
    SELECT wallet, count(*) FILTER (NOT batched) AS direct, count(*) FILTER (batched) AS in_batches,
           count(DISTINCT target) AS targets, first(target ORDER BY to_target DESC, target) AS top_target
    FROM (SELECT *, count(*) OVER (PARTITION BY wallet, target) AS to_target FROM calls) GROUP BY wallet
)
SELECT wallet, created_at, coalesce(n, 0) AS transactions, coalesce(direct, 0) AS direct_calls,
       coalesce(in_batches, 0) AS batched_calls, coalesce(targets, 0) AS distinct_targets, last_date, top_target
FROM set_ups FULL JOIN acted USING (wallet) LEFT JOIN called USING (wallet)
