-- The records that deletion requests bar, with their given, fetched and delivered versions.
-- Uses: page_documents, routed_messages
WITH requests AS (
    SELECT nullif(message ->> '$.data.customer._id', '')
    FROM (SELECT TRY_CAST(body AS JSON) AS message FROM webhook_messages)
    WHERE (message ->> '$.type') = 'customer.deleted'
), bodies AS (
    SELECT feed, record_id, document::JSON AS body, 'fetched' AS kind FROM page_documents
    UNION ALL
    SELECT target, record_id, payload, 'delivered' FROM routed_messages
), versions AS (
    SELECT 'raw_' || feed AS table_name, record_id, kind, body ->> 'customerId' AS customer,
           body ->> if(feed = 'scans', 'ticketId', 'transactionId') AS parent
    FROM bodies WHERE record_id IS NOT NULL
    UNION ALL SELECT 'raw_transactions', transaction_id, 'given', customer_id, NULL FROM raw_transactions
    UNION ALL SELECT 'raw_tickets', ticket_id, 'given', customer_id, transaction_id FROM raw_tickets
    UNION ALL SELECT 'raw_scans', scan_id, 'given', NULL, ticket_id FROM raw_scans
), barred_orders AS (
    SELECT table_name, record_id FROM versions
    WHERE table_name = 'raw_transactions' AND customer IN (FROM requests)
), barred_tickets AS (
    SELECT table_name, record_id FROM versions
    WHERE table_name = 'raw_tickets'
      AND (customer IN (FROM requests) OR parent IN (SELECT nullif(record_id, '') FROM barred_orders))
), barred_scans AS (
    SELECT table_name, record_id FROM versions
    WHERE table_name = 'raw_scans' AND parent IN (SELECT nullif(record_id, '') FROM barred_tickets)
)
SELECT table_name, record_id, count(*) FILTER (kind = 'given') AS given_rows,
       count(*) FILTER (kind = 'fetched') AS fetched_documents,
       count(*) FILTER (kind = 'delivered') AS deliveries, 0::BIGINT AS rows_left
FROM versions
SEMI JOIN (FROM barred_orders UNION FROM barred_tickets UNION FROM barred_scans)
    USING (table_name, record_id)
GROUP BY table_name, record_id
