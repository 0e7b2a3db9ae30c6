-- Who last wrote each record once all messages and all pages are applied.
-- Uses: routed_messages, upserted_tickets, upserted_orders, delivered_scans
-- Uses: last_fetched_tickets, last_fetched_orders, last_fetched_scans
WITH candidates AS (
    SELECT 'tickets' AS feed, ticket_id AS record_id, * FROM (
        SELECT 'given' AS written_by, * FROM raw_tickets
        UNION ALL BY NAME SELECT 'catchup' AS written_by, * FROM last_fetched_tickets
        UNION ALL BY NAME SELECT 'webhook' AS written_by, * FROM upserted_tickets
        WHERE ticket_id IN (SELECT record_id FROM routed_messages WHERE target = 'tickets'))
    UNION ALL BY NAME
    SELECT 'transactions' AS feed, transaction_id AS record_id, * FROM (
        SELECT 'given' AS written_by, * FROM raw_transactions
        UNION ALL BY NAME SELECT 'catchup' AS written_by, * FROM last_fetched_orders
        UNION ALL BY NAME SELECT 'webhook' AS written_by, * FROM upserted_orders
        WHERE transaction_id IN (SELECT record_id FROM routed_messages WHERE target = 'transactions'))
    UNION ALL BY NAME
    SELECT 'scans' AS feed, scan_id AS record_id, scan_result AS status, * FROM (
        SELECT 'given' AS written_by, * FROM raw_scans
        UNION ALL BY NAME SELECT 'catchup' AS written_by, * FROM last_fetched_scans
        UNION ALL BY NAME SELECT 'webhook' AS written_by, * FROM delivered_scans
        ANTI JOIN last_fetched_scans USING (scan_id))
)
SELECT DISTINCT ON (feed, record_id) feed, record_id, written_by,
       count(*) OVER (PARTITION BY feed, record_id, written_by) AS stored_rows,
       event_id, status, real_price, updated_at, ingested_at, ingestion_batch_id
FROM candidates
ORDER BY written_by = 'given', ingested_at DESC, written_by
