-- Uses: current_tickets, ticket_pricing, partner_list
WITH twice AS (
    SELECT sales_channel_id, net_price AS old_net,
           CASE WHEN is_complimentary THEN 0
                WHEN terms.partner_name IS NOT NULL THEN gross_price * coalesce(
                    if(ticket_category = 'adult', net_multiplier_adult, net_multiplier_other), 1)
                WHEN is_repriced AND sales_channel_id IN
                    ('sch-web', 'sch-pos', 'sch-kiosk', 'sch-internal-booking') THEN real_price
                ELSE gross_price END AS new_net,
           abs(new_net - old_net) > 1e-6 AS changed
    FROM current_tickets
    JOIN ticket_pricing USING (ticket_id)
    LEFT JOIN partner_list terms USING (sales_channel_id)
)
SELECT sales_channel_id, count(*) AS tickets, coalesce(sum(old_net), 0) AS old_net_revenue,
       coalesce(sum(new_net), 0) AS new_net_revenue, count(*) FILTER (changed) AS changed_tickets,
       coalesce(sum(new_net - old_net) FILTER (changed), 0) AS net_change
FROM twice GROUP BY sales_channel_id
