-- Uses: current_tickets, partner_rate_sheet
SELECT line_no, partner_name, sales_channel_id,
       (SELECT count(*) FROM current_tickets t WHERE t.sales_channel_id = whole) AS as_channel,
       (SELECT count(*) FROM current_tickets t WHERE t.undershop_id = whole) AS as_shop,
       (SELECT count(*) FROM current_tickets t WHERE t.sales_channel_id = bare) AS bare_as_channel,
       (SELECT count(*) FROM current_tickets t WHERE t.undershop_id = bare) AS bare_as_shop,
       EXISTS (FROM current_tickets t
               WHERE list_has_any([t.sales_channel_id, t.undershop_id], [whole, bare])) AS found
FROM (SELECT *, sales_channel_id AS whole, sales_channel_id[5:] AS bare FROM partner_rate_sheet)
WHERE sales_channel_id IS NOT NULL
