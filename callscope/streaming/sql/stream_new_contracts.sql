-- uses: calls
SELECT target, min(block_time) AS first_seen, first(wallet ORDER BY block_time, wallet) AS first_wallet
FROM calls
WHERE target <> '0x' || repeat('0', 40) AND target NOT IN (SELECT lower(address) FROM explorer_responses)
GROUP BY ALL
