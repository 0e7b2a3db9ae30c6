-- Uses: web_sessions, web_technology
WITH channels AS (
    SELECT report_date, sum(n)::BIGINT AS total_sessions,
           sum(if(via = 'Organic Search', n, 0))::BIGINT AS sessions_organic,
           sum(if(via = 'Paid Search', n, 0))::BIGINT AS sessions_paid_search,
           sum(if(via = 'Paid Social', n, 0))::BIGINT AS sessions_paid_social,
           sum(if(via = 'Organic Social', n, 0))::BIGINT AS sessions_organic_social,
           sum(if(via = 'Direct', n, 0))::BIGINT AS sessions_direct,
           sum(if(via = 'Referral', n, 0))::BIGINT AS sessions_referral,
           sum(if(via = 'Email', n, 0))::BIGINT AS sessions_email,
           sum(if(via = 'Display', n, 0))::BIGINT AS sessions_display
    FROM (SELECT report_date, default_channel_group AS via, sessions AS n FROM web_sessions)
    GROUP BY report_date
), devices AS (
    SELECT report_date, sum(n)::BIGINT AS device_total,
           sum(if(device = 'mobile', n, 0))::BIGINT AS sessions_mobile,
           sum(if(device = 'desktop', n, 0))::BIGINT AS sessions_desktop,
           sum(if(device = 'tablet', n, 0))::BIGINT AS sessions_tablet
    FROM (SELECT report_date, device_category AS device, sessions AS n FROM web_technology)
    GROUP BY report_date
)
SELECT *, sessions_mobile / nullif(device_total, 0) AS mobile_share
FROM channels FULL JOIN devices USING (report_date)
