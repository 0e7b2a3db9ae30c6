-- The example is the ticket with the least id.
-- Uses: current_tickets
SELECT coalesce(sales_channel_id, '(none)') AS channel, count(*) OVER same_channel AS tickets,
       ticket_id, undershop_id, origin, ticket_name, real_price
FROM current_tickets
WINDOW same_channel AS (PARTITION BY channel)
QUALIFY ticket_id = min(ticket_id) OVER same_channel
