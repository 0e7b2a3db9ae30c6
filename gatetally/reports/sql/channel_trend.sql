-- Uses: ticket_fact
WITH sold AS (
    SELECT purchase_date AS report_date, partner_type, ticket_id, is_complimentary
    FROM ticket_fact WHERE purchase_date BETWEEN DATE '2026-06-03' AND DATE '2026-08-31'
), grid AS (
    SELECT partner_type, DATE '2026-06-03' + unnest(range(90))::INTEGER AS report_date
    FROM (SELECT DISTINCT partner_type FROM sold)
)
SELECT report_date, partner_type, count(ticket_id) AS tickets_sold,
       count(*) FILTER (is_complimentary) AS comp_tickets,
       comp_tickets / nullif(tickets_sold, 0) AS comp_share
FROM grid LEFT JOIN sold USING (report_date, partner_type)
GROUP BY report_date, partner_type
