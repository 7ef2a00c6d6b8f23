SELECT list_name, lower(address) AS address, min(ordinal) AS ordinal, first(label ORDER BY ordinal) AS label,
       count(*) AS entries, count(DISTINCT label) FILTER (label <> '') AS distinct_labels
FROM (SELECT 'accounts' AS list_name, * FROM account_labels UNION ALL SELECT 'tokens', * FROM token_labels)
WHERE address IS NOT NULL GROUP BY 1, 2
