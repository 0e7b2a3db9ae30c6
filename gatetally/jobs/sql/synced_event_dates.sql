-- Uses: last_listed_events
SELECT listed.*, parent_id, if(known.event_id IS NULL, 'inserted', 'updated') AS action
FROM last_listed_events listed LEFT JOIN event_dates known ON known.event_id = listed.event_id
UNION ALL
SELECT *, 'kept' FROM event_dates ANTI JOIN last_listed_events USING (event_id)
