-- Uses: arrived_scans
SELECT DISTINCT ON (scan_id) * EXCLUDE (way, place, item_no)
FROM arrived_scans WHERE way = 'fetch' ORDER BY ingested_at DESC, place DESC, item_no DESC
