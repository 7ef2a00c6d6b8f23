-- uses: combined_interactions, top_contracts_all_time, contract_info, custom_labels, decode_symbols, rank_protocols
WITH listed AS (
    SELECT *, row_number() OVER (PARTITION BY report_name ORDER BY interactions DESC, address)::INTEGER AS rank
    FROM (SELECT 'recent' AS report_name, address, amount_of_times_interacted_with AS interactions
          FROM combined_interactions
          UNION ALL SELECT 'all_time', lower(destination_contract), interaction_count FROM top_contracts_all_time)
    QUALIFY rank <= 100
), best_ranks AS (
    SELECT target AS address, min(rank) AS best_rank FROM memberships JOIN rank_protocols USING (protocol) GROUP BY ALL
)
SELECT report_name, address, rank, interactions, coalesce(label, 'API Request Error') AS label,
       coalesce(contract_type, 'API Request Error') AS contract_type,
       if(contract_type = 'ERC20 Token', coalesce(symbol, 'Symbol not found'), 'N/A') AS token_symbol, custom_label,
       contract_type IS DISTINCT FROM 'ERC20 Token' AS kept,
       CASE WHEN kept AND report_name = 'all_time' THEN best_rank END AS protocol_rank
FROM listed LEFT JOIN contract_info USING (address) LEFT JOIN custom_labels USING (address)
LEFT JOIN (FROM decode_symbols QUALIFY lookup_id = max(lookup_id) OVER (PARTITION BY address)) USING (address)
LEFT JOIN best_ranks USING (address)
