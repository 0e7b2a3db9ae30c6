-- Uses: listed_offers
SELECT ticket_name, count(*) AS offers, list_sort(list_distinct(list(base_price))) AS prices,
       count(DISTINCT base_price) > 1 AS varies
FROM (SELECT DISTINCT ON (event_id, ticket_type_id) * FROM listed_offers
      WHERE event_id IS NOT NULL ORDER BY line_no DESC, place DESC)
GROUP BY ticket_name
