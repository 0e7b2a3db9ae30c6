-- Every row of the three raw tables, by its feed, its id and the time that it is filed under.
SELECT 'tickets' AS feed, ticket_id AS record_id, created_at AS filed_at, ingested_at
FROM raw_tickets
UNION ALL SELECT 'transactions', transaction_id, created_at, ingested_at FROM raw_transactions
UNION ALL SELECT 'scans', scan_id, scan_time, ingested_at FROM raw_scans
