-- uses: top_contracts_recent, direct_contracts_recent, multisend_transactions_recent
SELECT report_name, TIMESTAMP '2025-06-30 12:00:00' AS as_of, row_count,
       coalesce(transactions, 0)::BIGINT AS transactions
FROM (
    SELECT 'top_contracts_recent', count(*), sum(interaction_count) FROM top_contracts_recent
    UNION ALL
    SELECT 'direct_contracts_recent', count(*), sum(interaction_count) FROM direct_contracts_recent
    UNION ALL
    SELECT 'multisend_transactions_recent', count(*), count(*) FROM multisend_transactions_recent
) AS saved(report_name, row_count, transactions)
