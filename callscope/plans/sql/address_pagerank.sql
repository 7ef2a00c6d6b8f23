-- uses: calls
WITH RECURSIVE edges AS (
    SELECT wallet, target, count(*) / sum(count(*)) OVER (PARTITION BY wallet) AS share
    FROM calls WHERE wallet <> target GROUP BY wallet, target
), nodes AS (
    SELECT address, count(*) OVER () AS n, address NOT IN (SELECT wallet FROM edges) AS dangling
    FROM (SELECT wallet AS address FROM edges UNION SELECT target FROM edges)
), scores(step, address, dangling, score) AS (
    SELECT 0, address, dangling, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, address, nodes.dangling,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(nodes.dangling, score, 0)) OVER () / n)
    FROM scores
    JOIN nodes USING (address)
    LEFT JOIN (
        SELECT target AS address, sum(score * share) AS received
        FROM edges JOIN scores ON scores.address = wallet GROUP BY target
    ) USING (address)
    WHERE step < 20
)
SELECT address, score FROM scores WHERE step = 20
