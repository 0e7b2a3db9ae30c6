-- The allocated fees are added up from the tickets' own shares.
-- Uses: current_orders, ticket_fact
WITH shares AS (
    SELECT transaction_id,
           sum(coalesce(inner_charge_per_ticket, 0) + coalesce(outer_charge_per_ticket, 0))
               AS spread
    FROM ticket_fact GROUP BY transaction_id
)
SELECT sales_channel_id, count(*) AS orders,
       count(*) FILTER (abs(fee - coalesce(spread, 0)) > 1e-9) AS misallocated_orders,
       sum(fee) AS fees_charged, coalesce(sum(spread), 0) AS fees_allocated
FROM (SELECT *, coalesce(inner_charge, 0) + coalesce(outer_charge, 0) AS fee FROM current_orders)
LEFT JOIN shares USING (transaction_id)
GROUP BY sales_channel_id
