-- Uses: web_overview, web_traffic_split, web_purchases, sales_per_day
WITH site AS (
    SELECT report_date, sum(COLUMNS('users$|sessions$|^page_views$|^event_count$'))::BIGINT,
           sum(conversions) AS conversions, sum(user_engagement_duration) AS engaged_seconds
    FROM web_overview GROUP BY report_date
), bought AS (
    SELECT report_date, count(DISTINCT transaction_id) AS web_orders,
           sum(items_purchased)::BIGINT AS web_items_purchased,
           sum(purchase_revenue) AS web_purchase_revenue
    FROM web_purchases GROUP BY report_date
)
SELECT report_date, active_users, active_1_day_users AS dau, active_7_day_users AS wau,
       active_28_day_users AS mau, total_users, new_users, returning_users,
       new_users / nullif(total_users, 0) AS new_user_rate, sessions, engaged_sessions,
       engaged_sessions / nullif(sessions, 0) AS engagement_rate,
       engaged_seconds / nullif(active_users, 0) AS avg_engagement_time_sec, page_views,
       page_views / nullif(sessions, 0) AS pages_per_session, conversions, event_count,
       web_traffic_split.* EXCLUDE (report_date, total_sessions, device_total),
       bought.* EXCLUDE (report_date), web_orders / nullif(sessions, 0) AS web_conversion_rate,
       net_revenue AS ticket_net_revenue, tickets_sold
FROM site
LEFT JOIN web_traffic_split USING (report_date)
LEFT JOIN bought USING (report_date)
LEFT JOIN sales_per_day USING (report_date)
