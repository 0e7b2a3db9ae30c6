-- Uses: ticket_fact
WITH taken AS (
    SELECT purchase_date AS report_date,
           sum(net_price) FILTER (cashflow_status = 'collected') AS net_collected,
           sum(net_price) FILTER (cashflow_status = 'partner_settlement') AS net_partner_settlement,
           sum(net_price) FILTER (cashflow_status = 'pending') AS net_pending,
           sum(net_price) FILTER (cashflow_status = 'dispute') AS net_dispute,
           sum(net_price) FILTER (cashflow_status = 'refund') AS net_refund
    FROM ticket_fact GROUP BY ALL
), returned AS (
    SELECT refund_date AS report_date, count(*) AS tickets, sum(net_price) AS amount
    FROM ticket_fact GROUP BY ALL
)
SELECT report_date, coalesce(COLUMNS('^net_'), 0), coalesce(tickets, 0) AS tickets_paid_back,
       coalesce(amount, 0) AS net_paid_back
FROM taken FULL JOIN returned USING (report_date) WHERE report_date IS NOT NULL
