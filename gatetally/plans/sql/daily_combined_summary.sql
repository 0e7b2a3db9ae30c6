-- Uses: sales_per_day, daily_capacity_summary, daily_budgets, event_date_redemption
SELECT report_date, tickets_sold, orders, gross_revenue, net_revenue, comp_tickets,
       total_checkins AS redemptions, paid_checkins, comp_checkins,
       budgets.* EXCLUDE (report_date), cohorts.* EXCLUDE (event_date)
FROM (SELECT report_date FROM sales_per_day)
LEFT JOIN sales_per_day USING (report_date)
FULL JOIN (SELECT * RENAME (checkin_date AS report_date) FROM daily_capacity_summary)
    USING (report_date)
FULL JOIN (SELECT * RENAME (budget_date AS report_date) FROM daily_budgets) budgets
    USING (report_date)
LEFT JOIN event_date_redemption cohorts ON event_date = report_date
