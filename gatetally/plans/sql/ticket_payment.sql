-- Uses: current_tickets, current_orders, ticket_pricing
SELECT ticket_id,
       sha256(lower(regexp_replace(coalesce(o.customer_email, sold.customer_email),
                                   '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')))
           AS customer_email_hash,
       payment_method, payment_status, tax_rate,
       inner_charge / nullif(ticket_count, 0) AS inner_charge_per_ticket,
       outer_charge / nullif(ticket_count, 0) AS outer_charge_per_ticket,
       coalesce(
           MAP {'REFUND': 'refund', 'POS-CANCELED': 'refund', 'DISPUTE': 'dispute',
                'AWAITING': 'pending', 'EXTERNAL': 'partner_settlement'}[payment_status],
           if(payment_status IS NULL AND gross_price = 0, 'comp', 'collected')
       ) AS cashflow_status,
       if(cashflow_status = 'refund', o.updated_at, NULL) AS refunded_at,
       timezone('America/New_York', refunded_at)::DATE AS refund_date
FROM current_tickets sold
JOIN ticket_pricing USING (ticket_id)
LEFT JOIN current_orders o USING (transaction_id)
