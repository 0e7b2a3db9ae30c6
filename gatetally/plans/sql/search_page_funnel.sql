-- Uses: live_search_rows, page_performance
WITH found AS (
    SELECT report_date,
           regexp_replace(split_part(split_part(page, '?', 1), '#', 1), '^https?://[^/]*', '')
               AS page_path,
           count(DISTINCT query) FILTER (query <> '') AS queries, sum(s.clicks)::BIGINT AS clicks,
           sum(s.impressions)::BIGINT AS impressions,
           sum(s.clicks) / nullif(sum(s.impressions), 0) AS ctr,
           sum(s.avg_position * s.impressions) / nullif(sum(s.impressions), 0) AS avg_position
    FROM live_search_rows s WHERE page_path <> '' GROUP BY ALL
)
SELECT * FROM found LEFT JOIN (
    SELECT report_date, page_path, sum(page_views)::BIGINT AS page_views,
           sum(conversions) AS conversions
    FROM page_performance GROUP BY ALL
) USING (report_date, page_path)
