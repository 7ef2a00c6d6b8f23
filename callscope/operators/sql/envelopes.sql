-- Every bare payload, read with no soundness checks.
SELECT payload_id, tx_hash,
       CASE WHEN regexp_full_match(payload, '(0x)?([0-9a-fA-F]{2})*')
            THEN lower(regexp_replace(payload, '^0x', '')) END AS digits,
       digits LIKE '8d80ff0a%' AS ok,
       CASE WHEN ok AND length(digits) >= 72 THEN digits[9:72] END AS pointer_word,
       8 + 2 * TRY_CAST('0x' || pointer_word AS INTEGER)::BIGINT AS start,
       CASE WHEN start + 64 <= length(digits) THEN digits[start + 1:start + 64] END AS length_word,
       2 * coalesce(TRY_CAST('0x' || length_word AS INTEGER), 1000000000)::BIGINT AS size,
       CASE WHEN ok THEN coalesce(digits[start + 65:start + 64 + size], '') END AS packed
FROM multisend_payloads
