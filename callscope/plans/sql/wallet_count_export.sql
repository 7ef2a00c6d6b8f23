SELECT count(*) AS num_safes FROM wallets
