-- uses: executions
SELECT TIMESTAMP '2025-06-30' AS as_of, '0x' || upper(destination[3:]) AS destination_contract,
       count(*) AS interaction_count, count(DISTINCT wallet) AS unique_safe_wallets,
       min(block_date) AS first_interaction_date, max(block_date) AS last_interaction_date
FROM executions WHERE NOT to_zero AND NOT to_infrastructure AND loaded_at < TIMESTAMP '2025-06-30'
GROUP BY ALL ORDER BY interaction_count DESC, destination_contract LIMIT 100
