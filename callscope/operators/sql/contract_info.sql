-- The label and type of each address that has been looked up.
-- uses: current_replies, classify_abi
WITH judged AS (
    SELECT current_replies.*, contract_type AS abi_type FROM current_replies LEFT JOIN classify_abi USING (lookup_id)
)
SELECT own.address,
       CASE WHEN own.failure = 'request_error' THEN 'API Request Error'
            WHEN own.failure = 'api_error' THEN 'API Error'
            WHEN own.item IS NULL THEN 'Response Parse Error'
            WHEN own.implementation IS NULL THEN own.abi_type
            WHEN logic.address IS NULL OR logic.failure = 'request_error' THEN 'API Request Error'
            WHEN logic.status <> '1' THEN 'Proxy to Unverified Implementation'
            WHEN logic.abi IS NULL THEN 'Response Parse Error'
            ELSE logic.abi_type END AS contract_type,
       CASE WHEN contract_type IN ('API Request Error', 'Response Parse Error') THEN contract_type
            WHEN contract_type = 'API Error' THEN coalesce(own.error_text, 'API Error: No result')
            ELSE coalesce(nullif(own.contract_name, ''), 'Label not found') END AS label
FROM judged AS own LEFT JOIN judged AS logic ON logic.address = own.implementation
