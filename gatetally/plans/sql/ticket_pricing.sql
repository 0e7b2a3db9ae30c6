-- Uses: current_tickets
WITH listed AS (
    SELECT ticket_id, sales_channel_id, real_price,
           coalesce(types.ticket_name, sold.ticket_name) AS ticket_name,
           coalesce(ticket_category, 'other') AS ticket_category,
           coalesce(base_price, real_price) AS gross_price,
           (undershop_id IS NOT NULL AND real_price > 0 AND abs(real_price - base_price) > 0.01)
               IS TRUE AS is_repriced,
           is_repriced AND sales_channel_id IN
               ('sch-web', 'sch-pos', 'sch-kiosk', 'sch-internal-booking') AS hidden
    FROM current_tickets sold
    LEFT JOIN (FROM ticket_types WHERE is_active) types USING (ticket_type_id)
)
SELECT ticket_id, ticket_name, ticket_category, gross_price, gross_price = 0 AS is_complimentary,
       is_repriced,
       coalesce(terms.partner_name, if(hidden, 'Unattributed Partner', NULL)) AS partner_name,
       coalesce(terms.partner_type, if(hidden, 'unattributed', 'unknown')) AS partner_type,
       coalesce(terms.commission_rate, 0) AS commission_rate,
       CASE WHEN gross_price = 0 THEN 0
            WHEN terms.partner_name IS NULL THEN if(hidden, real_price, gross_price)
            ELSE gross_price * coalesce(
                if(ticket_category = 'adult', net_multiplier_adult, net_multiplier_other), 1)
       END AS net_price
FROM listed LEFT JOIN (FROM partners WHERE is_active) terms USING (sales_channel_id)
