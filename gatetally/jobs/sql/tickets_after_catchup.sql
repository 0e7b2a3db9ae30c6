-- Uses: last_fetched_tickets
FROM last_fetched_tickets
UNION ALL
FROM raw_tickets ANTI JOIN last_fetched_tickets USING (ticket_id)
