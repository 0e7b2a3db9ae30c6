-- Uses: ticket_fact
SELECT date_trunc('month', purchase_date)::DATE AS purchase_month, count(*) AS tickets,
       count(first_checkin_at) AS redeemed_tickets,
       count(*) - count(gross_price) AS unpriced_tickets,
       count(DISTINCT customer_email_hash) AS buyers, count(DISTINCT event_name) AS shows,
       coalesce(sum(gross_price), 0) AS gross_total, coalesce(sum(net_price), 0) AS net_total
FROM ticket_fact GROUP BY purchase_month
