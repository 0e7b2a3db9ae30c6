-- Fetched and delivered documents in one list, each with its place in the order of arrival.
-- Uses: page_documents, routed_messages
SELECT 'fetch' AS way, feed, record_id, document::JSON AS d, fetched_at AS ingested_at,
       batch_id AS ingestion_batch_id, page_id AS place, item_no
FROM page_documents WHERE record_id IS NOT NULL
UNION ALL
SELECT 'message', target, record_id, payload, received_at, 'webhook', delivery_id, 1
FROM routed_messages WHERE outcome = 'processed'
