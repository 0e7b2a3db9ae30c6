-- Uses: sales_per_day, daily_capacity_summary
SELECT report_date,
       coalesce(COLUMNS(['tickets_sold', 'orders', 'gross_revenue', 'net_revenue',
                         'total_checkins', 'net_revenue_redeemed']), 0)
FROM sales_per_day
FULL JOIN (SELECT * RENAME (checkin_date AS report_date) FROM daily_capacity_summary)
    USING (report_date)
WHERE report_date IS NOT NULL
