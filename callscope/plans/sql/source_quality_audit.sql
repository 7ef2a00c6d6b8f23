SELECT block_date, count(*) AS row_count,
       count(*) - count(DISTINCT (address, tx_hash, block_time, method, success, input)) AS repeated_rows,
       count(DISTINCT tx_hash) AS distinct_hashes,
       count(*) FILTER (loaded_at > block_time + INTERVAL 24 HOURS) AS late_rows,
       count(*) FILTER (method IS NULL OR success IS NULL OR input IS NULL) AS incomplete_rows,
       count(*) FILTER (address NOT IN (SELECT address FROM wallets)) AS unknown_wallet_rows
FROM wallet_transactions GROUP BY block_date
