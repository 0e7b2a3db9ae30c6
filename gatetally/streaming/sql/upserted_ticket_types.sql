-- Uses: routed_messages
WITH listed AS (
    SELECT received_at, delivery_id, unnest(payload -> '$.tickets[*]') AS t,
           generate_subscripts(payload -> '$.tickets[*]', 1) AS place
    FROM routed_messages WHERE outcome = 'processed' AND target = 'events'
), announced AS (
    SELECT DISTINCT ON (ticket_type_id) coalesce(t ->> '_id', '') AS ticket_type_id,
           coalesce(t ->> 'name', '') AS ticket_name,
           coalesce((t ->> 'price')::DOUBLE, 0) AS base_price,
           coalesce(
               if(base_price = 0, 'comp', NULL),
               [word FOR word IN ['child', 'youth', 'senior', 'student', 'ada', 'vip']
                IF contains(lower(ticket_name), word)][1],
               if(regexp_matches(lower(ticket_name), 'package|date night|family'), 'package', NULL),
               if(regexp_matches(lower(ticket_name), 'adult|^general admission$'), 'adult', 'other')
           ) AS ticket_category,
           coalesce((t ->> 'taxRate')::DOUBLE, 0) AS tax_rate,
           coalesce((t ->> 'active')::BOOLEAN, true) AS is_active, received_at AS updated_at
    FROM listed ORDER BY received_at DESC, delivery_id DESC, place DESC
)
FROM announced
UNION ALL
FROM ticket_types ANTI JOIN announced USING (ticket_type_id)
