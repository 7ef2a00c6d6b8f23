-- uses: enrich_contract_info, custom_labels, memberships
WITH report AS (
    SELECT address, contract_type AS kind, amount_of_times_interacted_with AS calls, custom_label,
           address IN (SELECT target FROM memberships) AS mapped
    FROM enrich_contract_info LEFT JOIN custom_labels USING (address)
), headings AS (
    SELECT kind AS contract_type FROM report UNION SELECT unnest(['ALL', 'NON_TOKEN'])
)
SELECT contract_type, count(address) AS addresses, coalesce(sum(calls), 0)::BIGINT AS interactions,
       count(custom_label) AS labelled_addresses,
       coalesce(sum(calls) FILTER (custom_label IS NOT NULL), 0)::BIGINT AS labelled_interactions,
       count(*) FILTER (mapped) AS mapped_addresses
FROM headings
LEFT JOIN report ON contract_type IN (kind, 'ALL') OR (contract_type = 'NON_TOKEN' AND kind <> 'ERC20 Token')
GROUP BY contract_type
