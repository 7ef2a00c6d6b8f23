-- uses: payload_records
SELECT payload_id, call_number, ('0x' || piece[1:2])::INTEGER AS operation,
       CASE operation WHEN 0 THEN 'CALL' WHEN 1 THEN 'DELEGATECALL' ELSE 'UNKNOWN' END AS operation_name,
       '0x' || piece[3:42] AS target,
       list_reduce([bit::BIGNUM FOR bit IN string_split('0' || ltrim(unhex(piece[43:106])::BIT::VARCHAR, '0'), '')],
                   lambda total, bit: total + total + bit)::VARCHAR AS value_wei,
       length(piece) // 2 - 85 AS data_length, '0x' || piece[171:] AS data,
       if(data_length >= 4, piece[171:178], NULL) AS selector
FROM payload_records
