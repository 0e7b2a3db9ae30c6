-- Uses: ticket_fact, current_tickets
WITH tickets AS (
    FROM ticket_fact
    JOIN (SELECT ticket_id, seller_id AS venue_id FROM current_tickets) USING (ticket_id)
), figures AS (
    SELECT venue_id, purchase_date AS report_date, count(*) AS tickets_sold,
           count(DISTINCT transaction_id) AS orders,
           count(*) FILTER (is_complimentary) AS comp_tickets,
           sum(gross_price) FILTER (NOT is_complimentary) AS gross_revenue,
           sum(net_price) FILTER (NOT is_complimentary) AS net_revenue
    FROM tickets GROUP BY ALL
    UNION ALL BY NAME
    SELECT venue_id, checkin_date AS report_date, count(*) AS total_checkins
    FROM tickets GROUP BY ALL
)
SELECT venue_id, report_date, coalesce(max(COLUMNS(* EXCLUDE (venue_id, report_date))), 0)
FROM figures WHERE report_date IS NOT NULL GROUP BY venue_id, report_date
