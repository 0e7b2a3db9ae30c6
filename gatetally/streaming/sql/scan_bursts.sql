WITH reads AS (
    SELECT DISTINCT ticket_id, device_id, scan_time, scan_id
    FROM raw_scans
    WHERE scan_type = 'checkin' AND scan_result = 'approved'
      AND ticket_id IS NOT NULL AND device_id IS NOT NULL AND scan_time IS NOT NULL
), paused AS (
    SELECT *, epoch_us(scan_time) - epoch_us(lag(scan_time) OVER in_order) > 10000000 AS is_start
    FROM reads WINDOW in_order AS (PARTITION BY ticket_id, device_id ORDER BY scan_time, scan_id)
), numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER in_order AS burst
    FROM paused WINDOW in_order AS (PARTITION BY ticket_id, device_id ORDER BY scan_time, scan_id)
)
SELECT ticket_id, device_id, min(scan_time) AS burst_start, max(scan_time) AS burst_end,
       count(*) AS scans
FROM numbered GROUP BY ticket_id, device_id, burst HAVING scans > 5
