WITH requests AS (
    SELECT nullif(message ->> '$.data.customer._id', '')
    FROM (SELECT TRY_CAST(body AS JSON) AS message FROM webhook_messages)
    WHERE (message ->> '$.type') = 'customer.deleted'
), erased_orders AS (
    SELECT transaction_id FROM raw_transactions WHERE customer_id IN (FROM requests)
), erased_tickets AS (
    SELECT ticket_id FROM raw_tickets
    WHERE customer_id IN (FROM requests) OR transaction_id IN (FROM erased_orders)
), erased_scans AS (
    SELECT scan_id FROM raw_scans WHERE ticket_id IN (FROM erased_tickets)
)
SELECT table_name, record_id, count(*) AS rows_removed
FROM (
    SELECT 'raw_transactions' AS table_name, transaction_id AS record_id
    FROM raw_transactions WHERE transaction_id IN (FROM erased_orders)
    UNION ALL
    SELECT 'raw_tickets', ticket_id FROM raw_tickets WHERE ticket_id IN (FROM erased_tickets)
    UNION ALL
    SELECT 'raw_scans', scan_id FROM raw_scans WHERE scan_id IN (FROM erased_scans)
)
GROUP BY ALL
