-- uses: combined_interactions, current_replies
WITH asked AS (
    SELECT address, 1 AS lookup_round FROM combined_interactions
    UNION
    SELECT implementation, 2 FROM combined_interactions JOIN current_replies USING (address)
    WHERE implementation NOT IN (SELECT address FROM combined_interactions)
)
SELECT asked.address, lookup_round, body, if(lookup_id IS NULL, 'not found', request_error) AS request_error
FROM asked LEFT JOIN current_replies USING (address) LEFT JOIN explorer_responses USING (lookup_id)
