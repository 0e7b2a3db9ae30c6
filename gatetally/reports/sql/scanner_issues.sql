-- Uses: ticket_fact
SELECT ticket_id, barcode, partner_name, total_scan_count, first_checkin_at, checkin_date,
       checkin_device, status
FROM ticket_fact WHERE total_scan_count > 5 AND checkin_date >= DATE '2026-08-25'
