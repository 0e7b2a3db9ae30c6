-- Uses: sales_per_day
WITH compared AS (
    SELECT report_date, net_revenue, tickets_sold, tickets_redeemed,
           max(net_revenue) OVER week_ago AS prev_net_revenue,
           avg(net_revenue) OVER last_week AS trailing_net_revenue,
           avg(tickets_sold) OVER last_week AS trailing_tickets_sold,
           avg(tickets_redeemed) OVER last_week AS trailing_tickets_redeemed
    FROM sales_per_day WHERE report_date IS NOT NULL
    WINDOW week_ago AS (ORDER BY report_date RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING),
           last_week AS (ORDER BY report_date RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT report_date, net_revenue, tickets_sold, tickets_redeemed, prev_net_revenue,
       100 * (net_revenue - prev_net_revenue) / nullif(prev_net_revenue, 0) AS change_pct,
       CASE WHEN abs(round(change_pct, 6)) <= 5 THEN 'yellow'
            WHEN change_pct > 0 THEN 'green' WHEN change_pct < 0 THEN 'red' END AS trend,
       COLUMNS('^trailing_')
FROM compared
