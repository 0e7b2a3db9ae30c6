-- Uses: known_buyer_tickets
WITH people AS (
    SELECT list(DISTINCT checkin_date ORDER BY checkin_date) AS days, count(*) AS tickets
    FROM known_buyer_tickets WHERE was_redeemed GROUP BY customer_email_hash
)
SELECT len(days) AS visits, count(*) AS visitors, sum(tickets)::BIGINT AS tickets_redeemed,
       count(*) / (SELECT count(*) FROM people) AS visitor_share,
       avg(days[2] - days[1]) AS avg_days_to_return
FROM people GROUP BY visits
