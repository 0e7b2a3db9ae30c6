-- Uses: sales_per_day, daily_capacity_summary
WITH days AS (
    SELECT range::DATE AS calendar_date, tickets_sold, gross_revenue AS gross_sold,
           net_revenue AS net_sold, total_checkins AS people_showed_up,
           gross_revenue_redeemed AS gross_redeemed, net_revenue_redeemed AS net_redeemed
    FROM range(DATE '2026-01-01', DATE '2026-09-08', INTERVAL 1 DAY)
    LEFT JOIN sales_per_day ON report_date = range
    LEFT JOIN daily_capacity_summary ON checkin_date = range
)
SELECT *, people_showed_up - tickets_sold AS checkin_surplus
FROM (SELECT calendar_date, coalesce(COLUMNS(* EXCLUDE (calendar_date)), 0) FROM days)
