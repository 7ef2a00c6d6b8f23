-- uses: export_heads, exec_arguments
SELECT line_id, tx_hash,
       CASE WHEN NOT is_exec THEN 'wrong_selector' WHEN canonical IS NULL THEN 'decode_error'
            WHEN canonical = digits THEN 'match' ELSE 'mismatch' END AS status
FROM export_heads LEFT JOIN exec_arguments ON origin = 'exports' AND id = line_id
