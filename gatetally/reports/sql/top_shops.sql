-- Uses: ticket_fact, current_tickets
WITH shops AS (
    SELECT date_trunc('month', purchase_date)::DATE AS purchase_month, undershop_id,
           count(*) AS tickets_sold, sum(gross_price) AS gross_revenue,
           sum(net_price) AS net_revenue
    FROM ticket_fact JOIN current_tickets USING (ticket_id)
    WHERE NOT is_complimentary AND purchase_date IS NOT NULL AND undershop_id <> ''
    GROUP BY ALL
)
SELECT purchase_month, undershop_id,
       (row_number() OVER (same_month ORDER BY round(net_revenue, 4) DESC, undershop_id))::INTEGER
           AS net_rank,
       tickets_sold, gross_revenue, net_revenue,
       if(sum(net_revenue) OVER same_month > 0,
          100 * net_revenue / sum(net_revenue) OVER same_month, 0) AS pct_of_month
FROM shops
WINDOW same_month AS (PARTITION BY purchase_month)
QUALIFY net_rank <= 10
