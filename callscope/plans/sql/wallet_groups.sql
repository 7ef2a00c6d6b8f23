-- uses: calls
WITH RECURSIVE known AS (
    SELECT DISTINCT '0x' || lower(hex(address)) AS wallet FROM wallets
), links AS (
    SELECT DISTINCT unnest([wallet, target]) AS one, unnest([target, wallet]) AS other
    FROM calls WHERE wallet IN (FROM known) AND target IN (FROM known)
), smallest(wallet, group_id) USING KEY (wallet) AS (
    SELECT wallet, wallet FROM known
    UNION ALL
    SELECT other, min(changed.group_id)
    FROM smallest AS changed JOIN links ON one = changed.wallet
    JOIN recurring.smallest AS held ON held.wallet = other AND held.group_id > changed.group_id
    GROUP BY other
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM smallest
