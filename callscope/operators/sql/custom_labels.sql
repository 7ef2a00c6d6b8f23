-- The label that the two lists give each address.
-- uses: dedupe_labels
SELECT address, arg_min(label, list_name) AS custom_label FROM dedupe_labels WHERE label <> '' GROUP BY ALL
