-- uses: current_replies
SELECT own.address, own.contract_name, own.implementation,
       CASE WHEN own.implementation IS NULL THEN 'own' WHEN logic.item IS NULL THEN 'unresolved'
            ELSE 'implementation' END AS abi_source,
       if(own.implementation IS NULL, own.abi, logic.abi) AS abi
FROM current_replies AS own LEFT JOIN current_replies AS logic ON logic.address = own.implementation
WHERE own.item IS NOT NULL
