-- uses: calls
SELECT target AS destination_contract, count(*) FILTER (NOT batched) AS interaction_count,
       nullif(count(DISTINCT wallet) FILTER (NOT batched), 0) AS unique_safe_wallets,
       min(block_date) FILTER (NOT batched) AS first_interaction_date,
       max(block_date) FILTER (NOT batched) AS last_interaction_date,
       count(*) FILTER (batched) AS multisend_interaction_count, count(*) AS total_interaction_count
FROM calls WHERE recent GROUP BY target
