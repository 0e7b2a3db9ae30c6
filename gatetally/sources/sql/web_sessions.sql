-- Uses: live_report_rows
SELECT row_id, property_id, report_date, d[1] AS source, d[2] AS medium, d[3] AS campaign,
       d[4] AS default_channel_group, d[5] AS device_category, d[6] AS country, d[7] AS city,
       d[8] AS landing_page, m[1]::BIGINT AS sessions, m[2]::BIGINT AS engaged_sessions,
       m[3]::BIGINT AS total_users, m[4]::BIGINT AS new_users, m[5]::BIGINT AS page_views,
       m[6] AS avg_session_duration, m[7] AS bounce_rate, m[8] AS conversions,
       m[9]::BIGINT AS event_count
FROM live_report_rows WHERE report = 'sessions'
