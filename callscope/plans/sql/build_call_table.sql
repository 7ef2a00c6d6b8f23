-- uses: calls
SELECT wallet, tx_hash, block_date, block_time, call_number, target,
       list_reduce([bit::BIGNUM FOR bit IN string_split('0' || ltrim(unhex(value)::BIT::VARCHAR, '0'), '')],
                   lambda total, bit: total + total + bit)::VARCHAR AS value_wei,
       length(data) // 2 AS data_length, if(data_length >= 4, data[:8], NULL) AS selector
FROM calls
