SELECT method, if(octet_length(input) >= 4, lower(hex(input))[:8], NULL) AS selector,
       selector IS NOT DISTINCT FROM '6a761202' AS is_exec, selector IS NOT DISTINCT FROM '8d80ff0a' AS is_multisend,
       count(*) AS row_count, count(*) - count(input) AS null_inputs, min(octet_length(input)) AS min_bytes,
       max(octet_length(input)) AS max_bytes, coalesce(sum(octet_length(input)), 0)::BIGINT AS total_bytes
FROM wallet_transactions GROUP BY 1, 2
