-- The dated web report rows that no later pull covers, with their values padded to full length.
WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(dimension_values[1].value, '\d{8}')
                   THEN try_strptime(dimension_values[1].value, '%Y%m%d')::DATE END AS report_date
    FROM web_report_rows
), pulls AS (
    SELECT DISTINCT pulled_at, range_start, range_end FROM web_report_rows
)
SELECT row_id, property_id, report, report_date, pulled_at,
       [coalesce(dimension_values[i].value, '(not set)') FOR i IN range(2, 10)] AS d,
       [coalesce(TRY_CAST(metric_values[i].value AS DOUBLE), 0) FOR i IN range(1, 11)] AS m
FROM dated
WHERE report_date IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM pulls
    WHERE pulls.pulled_at > dated.pulled_at
      AND dated.report_date BETWEEN pulls.range_start AND pulls.range_end
)
