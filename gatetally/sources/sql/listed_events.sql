-- The readable lines of the event listing.
SELECT line_no, e ->> '_id' AS event_id, e ->> 'name' AS event_name,
       timezone('UTC', TRY_CAST(e ->> 'start' AS TIMESTAMPTZ))::DATE AS event_date,
       e ->> 'start' AS event_start, e ->> 'end' AS event_end, e ->> 'parentId' AS parent_id,
       e -> '$.tickets[*]' AS types
FROM (SELECT line_no, TRY_CAST(line AS JSON) AS e FROM file_lines WHERE file_name = 'events.ndjson')
WHERE json_type(e) = 'OBJECT'
