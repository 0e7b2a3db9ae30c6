-- Uses: ticket_fact
WITH sellers AS (
    SELECT partner_name, partner_type, count(*) AS tickets_sold, sum(gross_price) AS gross_revenue,
           sum(net_price) AS net_revenue, sum(gross_price - net_price) AS commission_amount
    FROM ticket_fact WHERE NOT is_complimentary GROUP BY ALL
)
SELECT *, net_revenue / tickets_sold AS net_per_ticket,
       commission_amount / nullif(gross_revenue, 0) AS effective_commission_rate,
       if(sum(net_revenue) OVER () > 0, 100 * net_revenue / sum(net_revenue) OVER (), 0)
           AS pct_of_net,
       (rank() OVER (ORDER BY round(net_revenue, 4) DESC))::INTEGER AS net_rank
FROM sellers
