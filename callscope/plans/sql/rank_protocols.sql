-- uses: protocol_report_all_time, memberships
SELECT row_number() OVER (ORDER BY sum(interaction_count) DESC, protocol)::INTEGER AS rank, protocol,
       sum(interaction_count)::BIGINT AS total_interactions,
       string_agg(DISTINCT label, ', ' ORDER BY label) AS key_contracts
FROM protocol_report_all_time JOIN memberships ON target = lower(destination_contract)
GROUP BY protocol ORDER BY rank LIMIT 10
