-- Uses: ticket_fact
SELECT checkin_date, root_event_id, shows.event_name, count(*) AS checkins, daily_capacity,
       100 * checkins / nullif(daily_capacity, 0) AS utilisation_pct
FROM ticket_fact LEFT JOIN root_events shows ON shows.event_id = root_event_id
WHERE was_redeemed
GROUP BY checkin_date, root_event_id, shows.event_name, daily_capacity
