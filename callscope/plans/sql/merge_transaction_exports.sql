-- uses: typed_lines, transaction_heads
WITH winners AS (
    SELECT * FROM typed_lines WHERE reject_reason IS NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY wallet, hash, calldata)
), merged AS (
    SELECT block_date, false AS inserted FROM wallet_transactions
    UNION ALL
    SELECT day, true FROM winners
    ANTI JOIN transaction_heads AS stored
        ON stored.wallet = winners.wallet AND tx_hash = hash AND '0x' || digits IS NOT DISTINCT FROM calldata
)
SELECT block_date, count(*) FILTER (NOT inserted) AS existing_rows, count(*) FILTER (inserted) AS inserted_rows,
       count(*) AS total_rows
FROM merged GROUP BY block_date
