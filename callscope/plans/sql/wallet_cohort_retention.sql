-- uses: executions
WITH cohorts AS (
    SELECT '0x' || lower(hex(address)) AS wallet,
           date_trunc('month', timezone('UTC', min(created_at)))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM wallets GROUP BY address
), activity AS (
    SELECT cohort_month, date_diff('month', cohort_month, block_date)::INTEGER AS months_since, cohort_size, wallet
    FROM cohorts JOIN executions USING (wallet) WHERE block_date >= cohort_month
    UNION ALL
    SELECT cohort_month, 0, cohort_size, NULL FROM cohorts
)
SELECT cohort_month, months_since, cohort_size, count(DISTINCT wallet) AS active_wallets,
       active_wallets / cohort_size AS retention
FROM activity GROUP BY 1, 2, 3
