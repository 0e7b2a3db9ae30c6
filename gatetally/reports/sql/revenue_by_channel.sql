-- Uses: ticket_fact
SELECT partner_name, partner_type, sales_channel_id, count(*) AS tickets_sold,
       count(DISTINCT transaction_id) AS orders, sum(gross_price) AS gross_revenue,
       sum(net_price) AS net_revenue, gross_revenue - net_revenue AS commission_paid,
       avg(net_price) AS net_revenue_per_ticket,
       net_revenue / nullif(gross_revenue, 0) AS net_retention_rate
FROM ticket_fact
WHERE NOT is_complimentary AND purchase_date BETWEEN DATE '2026-01-01' AND DATE '2026-08-31'
GROUP BY partner_name, partner_type, sales_channel_id
