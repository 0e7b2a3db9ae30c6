SELECT DISTINCT ON (ticket_id) * FROM raw_tickets ORDER BY ingested_at DESC
