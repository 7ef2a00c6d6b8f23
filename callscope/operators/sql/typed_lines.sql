-- Every export line with its typed values and the first column that is not acceptable.
SELECT line_id,
       CASE WHEN regexp_full_match(address, '(0x)?[0-9a-fA-F]{40}') THEN '0x' || lower(address[-40:]) END AS wallet,
       CASE WHEN regexp_full_match(tx_hash, '(0x)?[0-9a-fA-F]{64}') THEN '0x' || lower(tx_hash[-64:]) END AS hash,
       try_strptime(block_date, '%Y-%m-%d')::DATE AS day,
       try_strptime(block_time, '%Y-%m-%d %H:%M:%S.%g UTC') AS moment,
       nullif(method, '') AS method,
       CASE lower(success) WHEN 'true' THEN true WHEN 'false' THEN false END AS succeeded,
       CASE WHEN input <> '' AND regexp_full_match(input, '(0x)?([0-9a-fA-F]{2})*')
            THEN '0x' || lower(regexp_replace(input, '^0x', '')) END AS calldata,
       CASE WHEN wallet IS NULL THEN 'address'
            WHEN hash IS NULL THEN 'tx_hash'
            WHEN (strftime(day, '%Y-%m-%d') = block_date) IS NOT TRUE THEN 'block_date'
            WHEN (strftime(moment, '%Y-%m-%d %H:%M:%S.%g UTC') = block_time) IS NOT TRUE THEN 'block_time'
            WHEN success <> '' AND succeeded IS NULL THEN 'success'
            WHEN input <> '' AND calldata IS NULL THEN 'input' END AS reject_reason
FROM transaction_exports
