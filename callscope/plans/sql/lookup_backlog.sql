-- uses: calls, current_replies
WITH judged AS (
    SELECT target,
           CASE WHEN own.address IS NULL THEN 'missing' WHEN own.item IS NULL THEN 'failed'
                WHEN own.implementation IS NOT NULL AND logic.item IS NULL THEN 'implementation' END AS reason,
           count(*) AS calls
    FROM calls
    LEFT JOIN current_replies AS own ON own.address = target
    LEFT JOIN current_replies AS logic ON logic.address = own.implementation
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY calls DESC, target) AS priority FROM judged WHERE reason IS NOT NULL
