-- Uses: current_tickets, last_fetched_tickets
SELECT *, if(ticket_id IN (SELECT ticket_id FROM raw_tickets), 'updated', 'inserted') AS action
FROM last_fetched_tickets
UNION ALL
SELECT *, 'kept' FROM current_tickets ANTI JOIN last_fetched_tickets USING (ticket_id)
