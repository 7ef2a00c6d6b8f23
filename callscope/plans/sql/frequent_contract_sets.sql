-- uses: calls
WITH singles AS (
    SELECT row_id, target, count(DISTINCT row_id) OVER () AS total
    FROM calls WHERE batched GROUP BY row_id, target QUALIFY count(*) OVER (PARTITION BY target) >= 5
), pairs AS (
    SELECT row_id, a.target || ',' || b.target AS targets, b.target AS last, a.total
    FROM singles AS a JOIN singles AS b USING (row_id)
    WHERE a.target < b.target QUALIFY count(*) OVER (PARTITION BY a.target, b.target) >= 5
), held AS (
    SELECT targets, 2 AS set_size, total FROM pairs
    UNION ALL
    SELECT targets || ',' || target, 3, pairs.total FROM pairs JOIN singles USING (row_id) WHERE target > last
)
SELECT targets, set_size, count(*) AS baskets, count(*) / total AS support
FROM held GROUP BY targets, set_size, total HAVING count(*) >= 5 AND 2000 * count(*) >= total
