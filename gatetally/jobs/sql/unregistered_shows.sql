-- Uses: last_listed_events
SELECT DISTINCT root_event_id AS event_id, listed.event_id IS NOT NULL AS found, event_name,
       TRY_CAST(event_start AS TIMESTAMPTZ) AS event_start,
       TRY_CAST(event_end AS TIMESTAMPTZ) AS event_end,
       NULL::BIGINT AS daily_capacity, true AS is_active
FROM raw_tickets LEFT JOIN last_listed_events listed ON listed.event_id = root_event_id
WHERE root_event_id IS NOT NULL AND root_event_id NOT IN (SELECT event_id FROM root_events)
