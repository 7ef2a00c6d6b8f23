-- uses: executions
WITH windows AS (
    SELECT block_date + unnest(range(31))::INTEGER AS report_date, destination, wallet,
           max(block_date) OVER () AS last_date
    FROM executions WHERE NOT to_zero
), counted AS (
    SELECT report_date, destination, count(*) AS interaction_count, count(DISTINCT wallet) AS unique_safe_wallets
    FROM windows WHERE report_date <= last_date GROUP BY ALL
)
SELECT report_date,
       row_number() OVER (PARTITION BY report_date ORDER BY interaction_count DESC, destination)::INTEGER AS rank,
       '0x' || upper(destination[3:]) AS destination_contract, interaction_count, unique_safe_wallets
FROM counted QUALIFY rank <= 100
