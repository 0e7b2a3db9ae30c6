-- Uses: live_report_rows
SELECT row_id, property_id, report_date, d[1] AS page_path, d[2] AS page_title,
       m[1]::BIGINT AS page_views, m[2]::BIGINT AS active_users, m[3]::BIGINT AS new_users,
       m[4]::BIGINT AS engaged_sessions, m[5] AS avg_session_duration, m[6] AS bounce_rate,
       m[7] AS conversions, m[8]::BIGINT AS event_count
FROM live_report_rows WHERE report = 'pages'
