-- Uses: web_acquisition
WITH summed AS (
    SELECT report_date, COLUMNS('^first_user_'), sum(COLUMNS('users$|sessions$'))::BIGINT,
           sum(conversions) AS converted, sum(user_engagement_duration) AS engaged_seconds
    FROM web_acquisition GROUP BY ALL
)
SELECT * EXCLUDE (converted, engaged_seconds),
       engaged_sessions / nullif(sessions, 0) AS engagement_rate, converted AS conversions,
       converted / nullif(total_users, 0) AS conversion_rate,
       engaged_seconds / nullif(total_users, 0) AS avg_engagement_time_sec
FROM summed
