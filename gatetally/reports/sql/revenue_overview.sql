-- Uses: daily_revenue_summary
SELECT report_date, coalesce(sum(tickets_sold), 0)::BIGINT AS tickets_sold,
       coalesce(sum(COLUMNS('^(gross_revenue|net_revenue|commission_amount)$')), 0),
       sum(if(partner_type = 'direct', mart.net_revenue, 0)) AS net_direct,
       sum(if(partner_type = 'ota', mart.net_revenue, 0)) AS net_ota,
       sum(if(partner_type = 'hotel', mart.net_revenue, 0)) AS net_hotel,
       sum(if(partner_type = 'group', mart.net_revenue, 0)) AS net_group,
       sum(if(partner_type NOT IN ('direct', 'ota', 'hotel', 'group'), mart.net_revenue, 0))
           AS net_other
FROM (SELECT DATE '2026-08-02' + range::INTEGER AS report_date FROM range(30))
LEFT JOIN daily_revenue_summary mart USING (report_date)
GROUP BY report_date
