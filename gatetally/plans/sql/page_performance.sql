-- Uses: web_pages
SELECT report_date, page_path, page_title, sum(p.page_views)::BIGINT AS page_views,
       sum(active_users)::BIGINT AS users, sum(new_users)::BIGINT AS new_users,
       sum(p.engaged_sessions)::BIGINT AS engaged_sessions,
       sum(p.avg_session_duration * p.engaged_sessions) / nullif(sum(p.engaged_sessions), 0)
           AS avg_session_duration,
       sum(p.bounce_rate * p.page_views) / nullif(sum(p.page_views), 0) AS bounce_rate,
       sum(p.conversions) AS conversions, sum(p.conversions) / nullif(users, 0) AS conversion_rate
FROM web_pages p GROUP BY report_date, page_path, page_title
