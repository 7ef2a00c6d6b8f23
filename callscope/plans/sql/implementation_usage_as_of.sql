-- uses: calls, replies
WITH credited AS (
    SELECT implementation, target, wallet, block_time
    FROM calls JOIN replies ON address = target AND fetched_at <= block_time AND item IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id, call_number ORDER BY fetched_at DESC, lookup_id DESC) = 1
)
SELECT implementation, count(*) AS calls, count(DISTINCT target) AS proxies,
       count(DISTINCT wallet) AS unique_wallets, min(block_time) AS first_call, max(block_time) AS last_call
FROM credited WHERE implementation IS NOT NULL GROUP BY ALL
