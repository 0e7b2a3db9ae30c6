-- Uses: legacy_actions
SELECT row_id, scan_code AS barcode, occurred_on AS purchased_at,
       timezone('America/New_York', occurred_on)::DATE AS purchase_date,
       scans AS total_scan_count, used_at AS first_checkin_at,
       timezone('America/New_York', used_at)::DATE AS checkin_date,
       used_at IS NOT NULL AS was_redeemed, returned_at AS refunded_at,
       timezone('America/New_York', returned_at)::DATE AS refund_date,
       before_discounts_price AS gross_price, gross_price AS real_price, revenue AS net_price,
       discount_amount / nullif(gross_price, 0) AS commission_rate,
       fee_fixed_inside + fee_percent_inside AS inner_charge_per_ticket,
       fee_fixed_outside + fee_percent_outside AS outer_charge_per_ticket,
       gross_price = 0 OR contains(ticket_type, 'Comp') AS is_complimentary,
       if(returned_at IS NULL, 'valid', 'refunded') AS status,
       if(returned_at IS NULL, 'paid', 'refunded') AS payment_status,
       if(returned_at IS NULL AND is_complimentary, 'complimentary', payment_status)
           AS cashflow_status
FROM legacy_actions bought, LATERAL (
    SELECT count(*) FILTER (later.audit_action = 'redeemed') AS scans,
           min(later.occurred_on) FILTER (later.audit_action = 'redeemed') AS used_at,
           min(later.occurred_on) FILTER (later.audit_action = 'refunded') AS returned_at
    FROM legacy_actions later WHERE later.scan_code = bought.scan_code
)
WHERE audit_action = 'purchased'
