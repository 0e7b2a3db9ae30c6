-- The former system's tickets with the fact's columns, apart from the load time and the show.
-- Uses: legacy_actions, legacy_ticket_history
SELECT history.*, 'TKT-' || scan_code AS ticket_id, 'TKT-' || order_number AS transaction_id,
       'TKT-EVENT-' || regexp_replace(event_name, '[^[:alnum:]]', '', 'g') AS event_id,
       'TKT-' || regexp_replace(by_identity, '[^[:alnum:]]', '', 'g') AS sales_channel_id,
       identity_email_hash AS customer_email_hash, ticket_group AS ticket_name,
       ticket_type AS ticket_category, ticket_type AS category_name,
       payment_gateway AS payment_method, 'legacy' AS origin,
       strftime(timezone('America/New_York', session_time), '%H:%M') AS slot_start_time,
       if(by_identity = 'Kiosk User', 'Box Office (Kiosk)', coalesce(by_identity, 'Unknown'))
           AS partner_name,
       if(by_identity = 'Partner Sales', 'ota', 'direct') AS partner_type,
       coalesce(MAP {'Kiosk User': 'Retail / Box Office', 'Box Office': 'Retail / Box Office',
                     'Legacy Web': 'Web Sales', 'Partner Sales': 'OTA'}[by_identity], 'Other')
           AS channel_group,
       NULL::VARCHAR AS customer_id, NULL::VARCHAR AS root_event_id,
       NULL::VARCHAR AS ticket_type_id, NULL::DOUBLE AS tax_rate, NULL::VARCHAR AS checkin_device
FROM legacy_ticket_history history JOIN legacy_actions USING (row_id)
