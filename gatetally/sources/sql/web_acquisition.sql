-- Uses: live_report_rows
SELECT row_id, property_id, report_date, d[1] AS first_user_source, d[2] AS first_user_medium,
       d[3] AS first_user_campaign, d[4] AS first_user_channel_group, m[1]::BIGINT AS new_users,
       m[2]::BIGINT AS total_users, m[3]::BIGINT AS sessions, m[4]::BIGINT AS engaged_sessions,
       m[5] AS conversions, m[6] AS user_engagement_duration
FROM live_report_rows WHERE report = 'acquisition'
