WITH RECURSIVE planned AS (
    SELECT DISTINCT *, coalesce(value_wei, '0') AS amount FROM planned_calls
), powers(bit, power) AS (
    SELECT 0, 1::BIGNUM UNION ALL SELECT bit + 1, power + power FROM powers WHERE bit < 256
), spelled(amount, next_bit, rest, bits) AS (
    SELECT DISTINCT amount, 256, amount::BIGNUM, '' FROM planned WHERE regexp_full_match(amount, '[0-9]+')
    UNION ALL
    SELECT amount, bit - 1, if(rest >= power, rest - power, rest), bits || if(rest >= power, '1', '0')
    FROM spelled JOIN powers ON bit = next_bit
), records AS (
    SELECT batch_id, call_number, coalesce(hex(call_data), '') AS data,
           CASE WHEN regexp_full_match(to_address, '(0x)?[0-9a-fA-F]{40}') AND bits[1] = '0' THEN
               lower('00' || to_address[-40:] || hex(bits[2:]::BIT::BLOB) || printf('%064x', length(data) // 2) || data)
           END AS record
    FROM planned LEFT JOIN (SELECT * FROM spelled WHERE next_bit < 0) USING (amount)
), batches AS (
    SELECT batch_id, count(*) AS call_count,
           if(count(record) = count(*), string_agg(record, '' ORDER BY call_number), NULL) AS packed
    FROM records GROUP BY ALL
)
SELECT batch_id, call_count, if(packed IS NULL, 'invalid', 'ok') AS status,
       printf('0x8d80ff0a%064x%064x', 32, length(packed) // 2) || packed
           || repeat('0', -length(packed) & 63) AS payload,
       '0x6a761202' || repeat('0', 24)
           || (SELECT lower(min(hex(address))) FROM address_registry WHERE list_kind = 'batch')
           || printf('%064x%064x%064x', 0, 320, 1) || repeat('0', 5 * 64)
           || printf('%064x%064x', 380 + length(payload[3:]) // 2, length(payload[3:]) // 2)
           || payload[3:] || repeat('0', 56 + 64) AS input
FROM batches
