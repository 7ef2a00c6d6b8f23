-- uses: calls, memberships
WITH mapped AS (
    SELECT *, count(*) OVER (PARTITION BY protocol, target) AS to_target FROM calls JOIN memberships USING (target)
)
SELECT protocol, count(*) AS total_interactions, count(*) FILTER (batched) AS batched_interactions,
       count(DISTINCT wallet) AS unique_wallets, count(DISTINCT target) AS contracts_used,
       first(target ORDER BY to_target DESC, target) AS top_contract
FROM mapped GROUP BY protocol
