SELECT wallet_version, count(*) AS num_safes, count(DISTINCT address) AS distinct_wallets,
       count(DISTINCT address) FILTER (address IN (SELECT address FROM wallet_transactions WHERE success))
           AS active_wallets
FROM wallets GROUP BY wallet_version
