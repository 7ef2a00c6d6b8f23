-- uses: export_batches
SELECT count(*) AS transactions, coalesce(sum(records), 0)::BIGINT AS forwarded_calls,
       count(*) FILTER (coalesce(records, 0) = 0) AS skipped_transactions
FROM export_batches
