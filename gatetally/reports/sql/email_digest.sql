-- Uses: ticket_fact, sales_per_day, daily_capacity_summary
WITH paid AS (
    SELECT purchase_date, sum(net_price) FILTER (channel_group = 'Retail / Box Office') AS retail,
           count(*) FILTER (ticket_category = 'package') AS gifts,
           sum(net_price) FILTER (ticket_category = 'package') AS gifts_net,
           count(*) FILTER (channel_group = 'Groups') AS grouped,
           sum(net_price) FILTER (channel_group = 'Groups') AS grouped_net
    FROM ticket_fact WHERE NOT is_complimentary GROUP BY ALL
)
SELECT d AS report_date, dayname(d) AS day_of_week,
       coalesce(sold.tickets_sold, 0) AS total_tickets_sold, coalesce(sold.orders, 0) AS orders,
       coalesce(sold.gross_revenue, 0) AS gross_revenue,
       coalesce(sold.net_revenue, 0) AS net_revenue, coalesce(retail, 0) AS retail_net_revenue,
       coalesce(sold.net_revenue, 0) + retail_net_revenue AS total_net_revenue,
       coalesce(sold.comp_tickets, 0) AS comp_tickets,
       coalesce(came.total_checkins, 0) AS total_redemptions,
       coalesce(gifts, 0) AS gift_card_tickets, coalesce(gifts_net, 0) AS gift_card_revenue,
       coalesce(grouped, 0) AS group_tickets, coalesce(grouped_net, 0) AS group_revenue,
       sold_then.tickets_sold AS prev_tickets_sold, sold_then.gross_revenue AS prev_gross_revenue,
       sold_then.net_revenue AS prev_net_revenue, came_then.total_checkins AS prev_redemptions
FROM (SELECT DATE '2026-08-31' AS d)
LEFT JOIN paid ON purchase_date = d
LEFT JOIN sales_per_day sold ON sold.report_date = d
LEFT JOIN sales_per_day sold_then ON sold_then.report_date = d - 7
LEFT JOIN daily_capacity_summary came ON came.checkin_date = d
LEFT JOIN daily_capacity_summary came_then ON came_then.checkin_date = d - 7
