-- uses: calls, contract_info, memberships
WITH used AS (
    SELECT target, coalesce(label, 'API Request Error') AS label,
           coalesce(contract_type, 'API Request Error') AS contract_type, count(*) AS calls,
           target IN (SELECT target FROM memberships) AS mapped
    FROM calls LEFT JOIN contract_info ON address = target
    WHERE contract_info.contract_type IS DISTINCT FROM 'ERC20 Token' GROUP BY 1, 2, 3
)
SELECT target, label, contract_type, calls,
       row_number() OVER (PARTITION BY mapped ORDER BY calls DESC, target) AS priority,
       sum(calls) OVER (ORDER BY mapped DESC, calls DESC, target) / sum(calls) OVER () AS coverage_once_mapped
FROM used QUALIFY NOT mapped
