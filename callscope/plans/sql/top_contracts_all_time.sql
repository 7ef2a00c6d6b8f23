-- uses: outside_stats
SELECT * FROM outside_stats ORDER BY interaction_count DESC, destination_contract LIMIT 100
