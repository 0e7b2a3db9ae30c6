-- Uses: arrived_documents, stored_records
SELECT feed, record_id, min(ingested_at) AS first_fetched_at, count(DISTINCT ingested_at) AS runs
FROM arrived_documents ANTI JOIN stored_records USING (feed, record_id)
WHERE feed IN ('tickets', 'transactions', 'scans')
GROUP BY feed, record_id
HAVING bool_and(way = 'fetch')
