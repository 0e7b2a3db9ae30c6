-- Uses: last_fetched_scans
FROM last_fetched_scans
UNION ALL
FROM raw_scans ANTI JOIN last_fetched_scans USING (scan_id)
