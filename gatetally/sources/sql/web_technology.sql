-- Uses: live_report_rows
SELECT row_id, property_id, report_date, d[1] AS device_category, d[2] AS operating_system,
       d[3] AS browser, d[4] AS screen_resolution, m[1]::BIGINT AS sessions,
       m[2]::BIGINT AS total_users, m[3]::BIGINT AS new_users, m[4]::BIGINT AS engaged_sessions,
       m[5] AS avg_session_duration, m[6] AS bounce_rate, m[7] AS conversions
FROM live_report_rows WHERE report = 'technology'
