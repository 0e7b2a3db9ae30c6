-- Scan documents as raw rows, with null for whatever they lack.
-- Uses: arrived_documents
SELECT record_id AS scan_id, d ->> 'ticketId' AS ticket_id,
       (d ->> 'time')::TIMESTAMPTZ AS scan_time, d ->> 'eventId' AS event_id,
       d ->> 'barcode' AS barcode, d ->> 'name' AS customer_name,
       d ->> 'ticketTypeId' AS ticket_type_id, d ->> 'ticketName' AS ticket_name,
       d ->> 'deviceId' AS device_id, d ->> 'type' AS scan_type,
       d ->> 'scanResult' AS scan_result, d ->> 'sellerId' AS seller_id,
       (d ->> 'createdAt')::TIMESTAMPTZ AS created_at,
       (d ->> 'updatedAt')::TIMESTAMPTZ AS updated_at,
       ingested_at, ingestion_batch_id, way, place, item_no
FROM arrived_documents WHERE feed = 'scans'
