-- Uses: listed_events
SELECT DISTINCT ON (event_id) event_id, event_name, event_date, event_start, event_end
FROM listed_events WHERE event_id IS NOT NULL ORDER BY line_no DESC
