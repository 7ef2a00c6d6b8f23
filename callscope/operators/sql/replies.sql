-- Every explorer lookup with the fields of its reply.
WITH documents AS (
    SELECT lookup_id, lower(address) AS address, timezone('UTC', fetched_at) AS fetched_at,
           CASE WHEN request_error IS NULL AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body END AS body
    FROM explorer_responses
)
SELECT lookup_id, address, fetched_at,
       CASE WHEN json_type(body, '$.status') = 'VARCHAR' THEN body ->> '$.status' END AS status,
       CASE WHEN status <> '0' AND json_type(body, '$.result[0]') = 'OBJECT' THEN body -> '$.result[0]' END AS item,
       CASE WHEN body IS NULL THEN 'request_error' WHEN status = '0' THEN 'api_error'
            WHEN item IS NULL THEN 'parse_error' END AS failure,
       CASE WHEN status = '0' AND json_type(body, '$.result') = 'VARCHAR' THEN body ->> '$.result' END AS error_text,
       CASE WHEN json_type(item, '$.ContractName') = 'VARCHAR' THEN item ->> '$.ContractName' END AS contract_name,
       CASE WHEN json_type(item, '$.Implementation') = 'VARCHAR' THEN lower(item ->> '$.Implementation') END
           AS implementation_text,
       nullif(implementation_text, '') AS implementation,
       CASE WHEN json_type(item, '$.ABI') = 'VARCHAR' THEN item ->> '$.ABI' END AS abi
FROM documents
