-- uses: calls
WITH members AS (
    SELECT wallet, target, count(*) OVER (PARTITION BY wallet) AS size
    FROM calls GROUP BY wallet, target QUALIFY size >= 10
)
SELECT a.wallet AS wallet_a, b.wallet AS wallet_b, count(*) AS shared_targets,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members AS a JOIN members AS b ON a.target = b.target AND a.wallet < b.wallet
GROUP BY a.wallet, b.wallet, a.size, b.size HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
