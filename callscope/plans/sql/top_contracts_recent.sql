-- uses: executions
SELECT '0x' || upper(destination[3:]) AS destination_contract, count(*) AS interaction_count,
       count(DISTINCT wallet) AS unique_safe_wallets, min(block_date) AS first_interaction_date,
       max(block_date) AS last_interaction_date
FROM executions WHERE NOT to_zero AND block_date >= DATE '2025-05-31'
GROUP BY ALL ORDER BY interaction_count DESC, destination_contract LIMIT 100
