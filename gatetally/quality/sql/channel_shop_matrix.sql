-- The sample prices are those of the five cheapest tickets.
-- Uses: current_tickets
SELECT channel, shop, count(*) AS tickets,
       (sum(tickets) OVER (PARTITION BY channel))::BIGINT AS channel_tickets,
       (sum(tickets) OVER (PARTITION BY shop))::BIGINT AS shop_tickets,
       channel IN ('(none)', '') AS channel_missing,
       coalesce(min(real_price, 5), []) AS sample_prices
FROM (SELECT coalesce(sales_channel_id, '(none)') AS channel,
             coalesce(undershop_id, '(none)') AS shop, ticket_id, real_price
      FROM current_tickets)
GROUP BY channel, shop
