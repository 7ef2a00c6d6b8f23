-- uses: replies
WITH listed AS (
    SELECT lookup_id, address, abi, TRY_CAST(abi AS JSON) AS document, document -> '$[*]' AS entries,
           [(entry ->> '$.type') || ' ' || (entry ->> '$.name') FOR entry IN entries] AS declared
    FROM replies WHERE item IS NOT NULL
)
SELECT lookup_id, address,
       CASE WHEN coalesce(abi, '') IN ('', 'Contract source code not verified') THEN 'Not a Verified Contract'
            WHEN json_type(document) IS DISTINCT FROM 'ARRAY'
              OR list_bool_or([json_type(entry) IS DISTINCT FROM 'OBJECT' FOR entry IN entries])
            THEN 'ABI Parse Error'
            WHEN list_bool_or([json_type(entry, '$.type') IS DISTINCT FROM 'VARCHAR'
                               OR ((entry ->> '$.type') IN ('function', 'event')
                                   AND json_type(entry, '$.name') IS DISTINCT FROM 'VARCHAR') FOR entry IN entries])
            THEN 'Response Parse Error'
            WHEN list_has_all(declared, ['function totalSupply', 'function balanceOf', 'function transfer',
                                         'function transferFrom', 'function approve', 'function allowance',
                                         'event Transfer', 'event Approval'])
            THEN 'ERC20 Token' ELSE 'Other Contract' END AS contract_type
FROM listed
