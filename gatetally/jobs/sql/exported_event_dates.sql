-- Uses: listed_events
SELECT event_id, nullif(event_name, '') AS event_name, event_date,
       nullif(COLUMNS('^(event_start|event_end|parent_id)$'), '')
FROM listed_events WHERE event_id <> ''
