-- Uses: last_fetched_scans
FROM last_fetched_scans
UNION ALL
(SELECT DISTINCT ON (scan_id) *
 FROM raw_scans ANTI JOIN last_fetched_scans USING (scan_id) ORDER BY ingested_at DESC)
