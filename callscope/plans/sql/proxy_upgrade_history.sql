-- uses: replies
WITH numbered AS (
    SELECT address, implementation, fetched_at,
           row_number() OVER (PARTITION BY address ORDER BY fetched_at, lookup_id) AS place,
           place - row_number() OVER (PARTITION BY address, implementation ORDER BY fetched_at, lookup_id) AS run
    FROM replies
    WHERE item IS NOT NULL AND address IN (SELECT address FROM replies WHERE implementation IS NOT NULL)
)
SELECT address, (row_number() OVER in_order)::INTEGER AS version_number, implementation,
       min(fetched_at) AS valid_from, lead(min(fetched_at)) OVER in_order AS valid_to, count(*) AS lookups
FROM numbered GROUP BY address, implementation, run
WINDOW in_order AS (PARTITION BY address ORDER BY min(place))
