-- Uses: live_report_rows
SELECT row_id, property_id, report_date, d[1] AS transaction_id, d[2] AS source, d[3] AS medium,
       d[4] AS campaign, d[5] AS default_channel_group, d[6] AS device_category, d[7] AS country,
       d[8] AS city, m[1]::BIGINT AS items_purchased, m[2] AS purchase_revenue
FROM live_report_rows WHERE report = 'purchases' AND d[1] NOT IN ('', '(not set)')
