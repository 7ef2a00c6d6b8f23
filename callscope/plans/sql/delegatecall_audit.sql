-- uses: executions, exec_arguments, calls
WITH delegated AS (
    SELECT destination AS target, wallet, block_date, true AS is_outer
    FROM executions JOIN exec_arguments ON origin = 'transactions' AND id = row_id WHERE operation <> 0
    UNION ALL
    SELECT target, wallet, block_date, false FROM calls WHERE operation = '01'
)
SELECT target, count(*) FILTER (is_outer) AS outer_calls, count(*) FILTER (NOT is_outer) AS inner_calls,
       count(DISTINCT wallet) AS unique_wallets, max(block_date) AS last_date
FROM delegated WHERE unhex(target[3:]) NOT IN (SELECT address FROM address_registry) GROUP BY target
