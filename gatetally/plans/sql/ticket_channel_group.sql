-- Uses: current_tickets, ticket_pricing
SELECT ticket_id,
       CASE WHEN is_complimentary THEN 'Comp'
            WHEN channel IN ('sch-pos', 'sch-kiosk', 'sch_lobby1', 'sch_lobby2')
                THEN 'Retail / Box Office'
            WHEN partner_type = 'ota' THEN 'OTA'
            WHEN regexp_matches(lower(ticket_name), 'pass') THEN 'Passes'
            WHEN regexp_matches(lower(ticket_name), 'voucher|gift') THEN 'Vouchers'
            WHEN channel = 'sch-internal-booking' THEN 'Groups'
            WHEN channel = 'sch-web' THEN if(is_repriced, 'Unattributed Partner', 'Web Sales')
            ELSE 'Other' END AS channel_group,
       CASE WHEN channel_group = 'Retail / Box Office' THEN 'Walk-in'
            WHEN channel_group IN ('Web Sales', 'OTA', 'Unattributed Partner') THEN 'Online'
            ELSE if(channel_group = 'Groups', 'Groups', 'Other') END AS channel_bucket
FROM ticket_pricing
JOIN (SELECT ticket_id, sales_channel_id AS channel FROM current_tickets) USING (ticket_id)
