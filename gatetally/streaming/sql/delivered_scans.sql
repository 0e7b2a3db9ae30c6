-- Uses: arrived_scans
SELECT DISTINCT ON (scan_id) scan_id, coalesce(ticket_id, '') AS ticket_id,
       coalesce(scan_time, ingested_at) AS scan_time,
       coalesce(COLUMNS(['event_id', 'barcode', 'customer_name', 'ticket_type_id', 'ticket_name']),
                ''),
       nullif(device_id, '') AS device_id,
       coalesce(COLUMNS(['scan_type', 'scan_result', 'seller_id']), ''),
       coalesce(COLUMNS(['created_at', 'updated_at']), ingested_at), ingested_at, ingestion_batch_id
FROM arrived_scans
WHERE way = 'message' AND scan_id NOT IN (SELECT scan_id FROM raw_scans)
ORDER BY ingested_at, place
