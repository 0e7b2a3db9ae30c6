-- Uses: arrived_scans
SELECT DISTINCT ON (scan_id) * EXCLUDE (way, place, item_no)
       REPLACE ('backfill-' || ingestion_batch_id AS ingestion_batch_id)
FROM arrived_scans ANTI JOIN raw_scans USING (scan_id)
WHERE way = 'fetch' ORDER BY ingested_at, place, item_no
