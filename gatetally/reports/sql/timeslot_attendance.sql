-- Uses: ticket_fact
WITH booked AS (
    SELECT event_date AS visit_date, root_event_id, slot_start_time,
           count(*) AS tickets_booked, count(*) FILTER (NOT was_redeemed) AS tickets_unused
    FROM ticket_fact WHERE event_date IS NOT NULL GROUP BY ALL
), came AS (
    SELECT checkin_date AS visit_date, root_event_id, slot_start_time, count(*) AS total_checkins,
           count(*) FILTER (NOT is_complimentary) AS paid_checkins,
           count(*) FILTER (is_complimentary) AS comp_checkins,
           avg(CASE WHEN regexp_full_match(slot_start_time, '([01]\d|2[0-3]):[0-5]\d')
                    THEN date_diff('minute', TRY_CAST(slot_start_time || ':00' AS TIME),
                                   timezone('America/New_York', first_checkin_at)::TIME) END) AS delay
    FROM ticket_fact WHERE checkin_date IS NOT NULL GROUP BY ALL
)
SELECT visit_date, root_event_id, slot_start_time,
       coalesce(max(COLUMNS('^tickets_|_checkins$')), 0), max(delay) AS avg_delay_minutes
FROM (FROM booked UNION ALL BY NAME FROM came)
GROUP BY visit_date, root_event_id, slot_start_time
