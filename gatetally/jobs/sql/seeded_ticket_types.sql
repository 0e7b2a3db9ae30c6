-- Uses: listed_offers
SELECT DISTINCT ON (ticket_type_id) ticket_type_id, ticket_name, base_price,
       CASE WHEN regexp_matches(ticket_name, '(?i)adult') THEN 'adult'
            WHEN regexp_matches(ticket_name, '(?i)youth|child|kid') THEN 'youth'
            WHEN regexp_matches(ticket_name, '(?i)senior') THEN 'senior'
            WHEN regexp_matches(ticket_name, '(?i)student') THEN 'student'
            WHEN regexp_matches(ticket_name, '(?i)infant|baby|toddler') THEN 'infant'
            ELSE 'other' END AS ticket_category,
       coalesce(tax_rate, 0) AS tax_rate, is_active, event_id AS first_event_id,
       count(*) OVER (PARTITION BY ticket_type_id) AS event_count
FROM listed_offers ORDER BY line_no, place
