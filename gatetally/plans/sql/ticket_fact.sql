-- Uses: current_tickets, first_checkin, ticket_pricing, ticket_channel_group, ticket_payment
SELECT ticket_id, transaction_id, barcode, customer_id, customer_email_hash, event_id,
       root_event_id, ticket_type_id, priced.ticket_name, ticket_category, category_name,
       slot_start_time, sales_channel_id, partner_name, partner_type, gross_price, real_price,
       commission_rate, net_price, is_complimentary, status, origin, created_at AS purchased_at,
       timezone('America/New_York', created_at)::DATE AS purchase_date, payment_method,
       payment_status, inner_charge_per_ticket, outer_charge_per_ticket, tax_rate,
       first_checkin_at IS NOT NULL AS was_redeemed, first_checkin_at, checkin_date, checkin_device,
       coalesce(total_scan_count, 0) AS total_scan_count, ingested_at, channel_group,
       cashflow_status, refunded_at, refund_date, event_name,
       coalesce(performed_on, checkin_date) AS event_date
FROM current_tickets
JOIN ticket_pricing priced USING (ticket_id)
JOIN ticket_channel_group USING (ticket_id)
JOIN ticket_payment USING (ticket_id)
LEFT JOIN first_checkin USING (ticket_id)
LEFT JOIN (SELECT event_id AS root_event_id, event_name FROM root_events) USING (root_event_id)
LEFT JOIN (SELECT event_id, event_date AS performed_on FROM event_dates) USING (event_id)
