WITH loads AS (
    SELECT 'raw_tickets' AS table_name, ticket_id AS id, ingested_at,
           transaction_id IN (SELECT transaction_id FROM raw_transactions) AS linked
    FROM raw_tickets
    UNION ALL
    SELECT 'raw_transactions', transaction_id, ingested_at,
           transaction_id IN (SELECT transaction_id FROM raw_tickets)
    FROM raw_transactions
    UNION ALL
    SELECT 'raw_scans', scan_id, ingested_at, ticket_id IN (SELECT ticket_id FROM raw_tickets)
    FROM raw_scans
)
SELECT table_name, count(id) AS row_count, count(DISTINCT id) AS distinct_ids,
       distinct_ids - count(DISTINCT id) FILTER (linked) AS orphan_ids,
       max(ingested_at) AS last_ingested_at,
       (epoch_us(TIMESTAMPTZ '2026-09-02 11:00:00+00') - epoch_us(last_ingested_at)) / 3.6e9
           AS hours_since,
       (hours_since <= 26) IS NOT TRUE AS is_stale
FROM (SELECT unnest(['raw_tickets', 'raw_transactions', 'raw_scans']) AS table_name)
LEFT JOIN loads USING (table_name)
GROUP BY table_name
