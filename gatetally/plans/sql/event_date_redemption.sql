-- Uses: ticket_fact
SELECT event_date, count(*) AS tickets_for_event_date,
       count(*) FILTER (NOT is_complimentary) AS paid_tickets_for_event_date,
       count(*) FILTER (NOT is_complimentary AND was_redeemed) AS redeemed_for_event_date,
       avg(was_redeemed::INTEGER) FILTER (NOT is_complimentary) AS redemption_rate
FROM ticket_fact WHERE event_date IS NOT NULL GROUP BY event_date
