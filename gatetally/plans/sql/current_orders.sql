SELECT DISTINCT ON (transaction_id) *
FROM raw_transactions
ORDER BY updated_at DESC NULLS LAST, ingested_at DESC
