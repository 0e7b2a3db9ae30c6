-- Uses: live_report_rows
WITH extra AS (
    SELECT pulled_at, property_id, report_date, arg_max(m, row_id) AS x
    FROM live_report_rows WHERE report = 'overview_extra' GROUP BY ALL
)
SELECT row_id, property_id, report_date, m[1]::BIGINT AS active_users,
       m[2]::BIGINT AS active_1_day_users, m[3]::BIGINT AS active_7_day_users,
       m[4]::BIGINT AS active_28_day_users, m[5]::BIGINT AS total_users, m[6]::BIGINT AS new_users,
       greatest(coalesce(x[5] - x[6], m[5] - m[6]), 0)::BIGINT AS returning_users,
       m[7]::BIGINT AS sessions, m[8]::BIGINT AS engaged_sessions,
       coalesce(x[1], 0) AS engagement_rate, m[9] AS avg_session_duration,
       m[10]::BIGINT AS page_views, coalesce(x[2], 0) AS conversions,
       coalesce(x[3], 0) AS user_engagement_duration, coalesce(x[4], 0)::BIGINT AS event_count
FROM live_report_rows LEFT JOIN extra USING (pulled_at, property_id, report_date)
WHERE report = 'overview'
