-- The successful executions, with the packed bytes of those whose data is a sound multiSend call.
-- uses: transaction_heads
SELECT *,
       8 + 2 * TRY_CAST('0x' || data[9:72] AS INTEGER)::BIGINT AS packed_at,
       2 * TRY_CAST('0x' || data[packed_at + 1:packed_at + 64] AS INTEGER)::BIGINT AS packed_size,
       packed_at + 64 + (packed_size + 63) // 64 * 64 AS packed_end,
       CASE WHEN data LIKE '8d80ff0a%' AND packed_at >= 72 AND packed_end <= length(data)
             AND trim(data[packed_at + 65 + packed_size:packed_end], '0') = ''
            THEN data[packed_at + 65:packed_at + 64 + packed_size] END AS packed,
       destination = '0x' || repeat('0', 40) AS to_zero,
       block_time >= TIMESTAMP '2025-05-31 12:00:00' AS recent,
       unhex(destination[3:]) IN (SELECT address FROM address_registry WHERE list_kind = 'batch') AS batched,
       unhex(destination[3:]) IN (SELECT address FROM address_registry WHERE list_kind = 'infrastructure')
           AS to_infrastructure
FROM transaction_heads
WHERE method = 'execTransaction' AND success AND length(digits) >= 72
