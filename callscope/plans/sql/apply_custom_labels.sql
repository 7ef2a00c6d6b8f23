-- uses: combined_interactions, custom_labels
SELECT * FROM combined_interactions LEFT JOIN custom_labels USING (address)
