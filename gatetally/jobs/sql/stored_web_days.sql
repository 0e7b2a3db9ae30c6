-- What each web analytics table holds per day.
-- Uses: live_report_rows
SELECT report, report_date, count(*) AS stored_rows, sum(m[1])::BIGINT AS first_metric_total,
       max(pulled_at) AS last_pulled_at
FROM live_report_rows
WHERE report IN ('sessions', 'overview', 'pages', 'technology', 'acquisition')
   OR (report = 'purchases' AND d[1] NOT IN ('', '(not set)'))
GROUP BY report, report_date
