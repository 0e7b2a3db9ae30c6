-- The results of web purchases at both grains; `is_lifetime` tells them apart.
-- Uses: last_click_purchases, current_orders, ticket_fact
WITH credited AS (
    SELECT click.* EXCLUDE (transaction_id), checkout_id, ticket_fact.*
    FROM last_click_purchases click
    JOIN current_orders ON checkout_id = click.transaction_id
    LEFT JOIN ticket_fact ON ticket_fact.transaction_id = current_orders.transaction_id
)
SELECT grouping(report_date) = 1 AS is_lifetime, report_date, source, medium, campaign,
       default_channel_group, count(DISTINCT checkout_id) AS orders,
       count(ticket_id) AS tickets_sold, count(*) FILTER (was_redeemed) AS tickets_redeemed,
       avg(was_redeemed::INTEGER) AS redemption_rate,
       sum(gross_price) AS gross_revenue, sum(net_price) AS net_revenue,
       sum(if(was_redeemed, gross_price, 0)) AS gross_revenue_redeemed,
       sum(if(was_redeemed, net_price, 0)) AS net_revenue_redeemed,
       gross_revenue / nullif(tickets_sold, 0) AS avg_ticket_price,
       count(*) FILTER (is_complimentary) AS comp_tickets,
       avg(checkin_date - purchase_date) AS avg_days_to_visit,
       avg((NOT was_redeemed)::INTEGER) FILTER (purchase_date < DATE '2026-08-25') AS no_show_rate
FROM credited
GROUP BY campaign, default_channel_group, GROUPING SETS ((report_date, source, medium), ())
