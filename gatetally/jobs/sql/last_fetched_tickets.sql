-- Uses: arrived_tickets
SELECT DISTINCT ON (ticket_id) * EXCLUDE (way, place, item_no)
FROM arrived_tickets WHERE way = 'fetch' ORDER BY ingested_at DESC, place DESC, item_no DESC
