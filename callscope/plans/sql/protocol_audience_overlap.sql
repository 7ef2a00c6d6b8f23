-- uses: calls, memberships
WITH audiences AS (
    SELECT protocol, wallet, count(*) OVER (PARTITION BY protocol) AS size
    FROM calls JOIN memberships USING (target) GROUP BY protocol, wallet
)
SELECT a.protocol AS protocol_a, b.protocol AS protocol_b, a.size AS wallets_a, b.size AS wallets_b,
       count(*) AS shared_wallets, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audiences AS a JOIN audiences AS b ON a.wallet = b.wallet AND a.protocol < b.protocol
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
