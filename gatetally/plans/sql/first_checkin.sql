SELECT ticket_id,
       min(scan_time) FILTER (scan_type = 'checkin') AS first_checkin_at,
       timezone('America/New_York', first_checkin_at)::DATE AS checkin_date,
       first(device_id ORDER BY scan_time NULLS FIRST, scan_id, device_id)
           FILTER (scan_type = 'checkin' AND device_id IS NOT NULL) AS checkin_device,
       count(*) FILTER (scan_type = 'checkin') AS total_scan_count
FROM raw_scans
WHERE scan_result = 'approved' AND ticket_id IS NOT NULL
GROUP BY ticket_id
