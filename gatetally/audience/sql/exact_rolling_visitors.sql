-- Uses: known_buyer_tickets
SELECT d AS checkin_date, count(*) FILTER (t.checkin_date = d) AS checkins,
       count(DISTINCT customer_email_hash) FILTER (t.checkin_date = d) AS visitors_1d,
       count(DISTINCT customer_email_hash) FILTER (t.checkin_date > d - 7) AS visitors_7d,
       count(DISTINCT customer_email_hash) AS visitors_28d
FROM (SELECT DISTINCT checkin_date AS d FROM known_buyer_tickets)
JOIN known_buyer_tickets t ON t.checkin_date BETWEEN d - 27 AND d
GROUP BY d
