-- The latest explorer lookup of each address.
-- uses: replies
SELECT * FROM replies QUALIFY lookup_id = max(lookup_id) OVER (PARTITION BY address)
