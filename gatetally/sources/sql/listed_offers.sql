-- Each time that an event lists a ticket type.
-- Uses: listed_events
SELECT line_no, place, event_id, t ->> '_id' AS ticket_type_id, t ->> 'name' AS ticket_name,
       (t ->> 'price')::DOUBLE AS base_price, (t ->> 'taxRate')::DOUBLE AS tax_rate,
       (t ->> 'active')::BOOLEAN AS is_active
FROM (SELECT *, unnest(types) AS t, generate_subscripts(types, 1) AS place FROM listed_events)
WHERE ticket_type_id IS NOT NULL
