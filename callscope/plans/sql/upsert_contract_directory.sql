-- uses: replies, current_replies
SELECT totals.*, nullif(good.contract_name, '') AS contract_name, good.implementation,
       latest.item IS NULL AS last_failed
FROM (
    SELECT address, count(*) AS lookups, max(lookup_id) FILTER (item IS NOT NULL) AS good_lookup_id
    FROM replies GROUP BY address
) AS totals
JOIN current_replies AS latest USING (address)
LEFT JOIN replies AS good ON good.lookup_id = good_lookup_id
