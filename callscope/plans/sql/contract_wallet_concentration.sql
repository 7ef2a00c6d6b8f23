-- uses: calls
WITH by_wallet AS (
    SELECT target, wallet, count(*) AS made, sum(made) OVER (PARTITION BY target)::BIGINT AS total,
           sum(made) OVER (PARTITION BY target ORDER BY made DESC, wallet) - made AS before
    FROM calls GROUP BY target, wallet
)
SELECT target, total AS calls, count(*) AS unique_wallets, arg_min(wallet, before) AS top_wallet,
       max(made / total) AS top_share, sum((made / total) ** 2) AS concentration,
       count(*) FILTER (2 * before < total) AS wallets_for_half
FROM by_wallet GROUP BY target, total
