-- Uses: ticket_fact
SELECT sales_channel_id, partner_name, partner_type, count(*) AS tickets_sold,
       count(*) FILTER (was_redeemed) AS tickets_redeemed,
       avg(was_redeemed::INTEGER) AS redemption_rate, count(*) FILTER (mature) AS mature_tickets,
       count(*) FILTER (mature AND NOT was_redeemed) AS no_shows,
       avg((NOT was_redeemed)::INTEGER) FILTER (mature) AS no_show_rate
FROM (SELECT *, purchase_date < DATE '2026-08-25' AS mature FROM ticket_fact)
WHERE NOT is_complimentary GROUP BY ALL
