-- The former system's audit trail, typed and anonymised, up to the cutover.
WITH stripped AS (
    SELECT row_id, source_sheet, identity_email <> '' AS has_email,
           nullif(regexp_replace(COLUMNS(* EXCLUDE (row_id, source_sheet)),
                                 '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
    FROM legacy_audit
), typed AS (
    SELECT row_id,
           timezone('UTC', try_strptime(COLUMNS('^(session_time|occurred_on)$'),
                                        ['%m/%d/%Y %H:%M', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y'])),
           TRY_CAST(regexp_extract(COLUMNS('_price$|_amount$|^fee_|^revenue$'),
                                   '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
    FROM stripped
)
SELECT row_id, source_sheet, seller, event_name, ticket_group, ticket_type, gl_code, t.session_time,
       CASE WHEN has_email THEN sha256(lower(coalesce(identity_email, ''))) END
           AS identity_email_hash,
       cart_number, order_number, scan_code, t.occurred_on, audit_action, by_identity,
       payment_gateway, t.* EXCLUDE (row_id, session_time, occurred_on),
       checkout_rules, code_groups, codes
FROM stripped JOIN typed t USING (row_id)
WHERE t.occurred_on IS NULL OR t.occurred_on < TIMESTAMPTZ '2025-07-09 00:00:00+00'
