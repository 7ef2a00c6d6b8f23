-- uses: executions
WITH set_ups AS (
    SELECT DISTINCT '0x' || lower(hex(address)) AS wallet, timezone('UTC', created_at) AS created_at FROM wallets
)
SELECT set_ups.wallet, created_at, count(block_time) AS transactions, min(block_time) AS first_time
FROM set_ups
LEFT JOIN executions ON executions.wallet = set_ups.wallet
                    AND block_time >= created_at AND block_time < created_at + INTERVAL 7 DAYS
GROUP BY ALL
