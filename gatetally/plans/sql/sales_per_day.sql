-- The revenue mart summed over the rows of each day.
-- Uses: daily_revenue_summary
SELECT report_date, sum(tickets_sold)::BIGINT AS tickets_sold, sum(orders)::BIGINT AS orders,
       sum(gross_revenue) AS gross_revenue, sum(net_revenue) AS net_revenue,
       sum(comp_tickets_sold)::BIGINT AS comp_tickets,
       sum(tickets_redeemed)::BIGINT AS tickets_redeemed
FROM daily_revenue_summary GROUP BY report_date
