-- uses: expand_nested_calls
SELECT target, count(*) AS calls, count(*) FILTER (depth > 1) AS deeply_nested_calls,
       count(DISTINCT wallet) AS unique_wallets, max(depth) AS max_depth
FROM expand_nested_calls WHERE is_leaf GROUP BY target
