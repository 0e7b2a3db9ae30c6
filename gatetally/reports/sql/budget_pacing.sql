-- Uses: daily_combined_summary
WITH so_far AS (
    SELECT report_date,
           coalesce(sum(tickets_sold) OVER mtd, 0)::BIGINT AS mtd_tickets_sold,
           coalesce(sum(redemptions) OVER mtd, 0)::BIGINT AS mtd_redemptions,
           coalesce(sum(net_revenue) OVER mtd, 0) AS mtd_net_revenue,
           coalesce(sum(budgeted_tickets_sold) OVER mtd, 0)::BIGINT AS mtd_budgeted_tickets_sold,
           coalesce(sum(budgeted_redemptions) OVER mtd, 0)::BIGINT AS mtd_budgeted_redemptions,
           coalesce(sum(budgeted_net_revenue) OVER mtd, 0) AS mtd_budgeted_net_revenue
    FROM (SELECT range::DATE AS report_date
          FROM range(DATE '2026-01-01', DATE '2026-09-01', INTERVAL 1 DAY))
    LEFT JOIN daily_combined_summary USING (report_date)
    WINDOW mtd AS (PARTITION BY month(report_date) ORDER BY report_date)
)
SELECT *, mtd_tickets_sold / nullif(mtd_budgeted_tickets_sold, 0) AS tickets_attainment,
       mtd_redemptions / nullif(mtd_budgeted_redemptions, 0) AS redemptions_attainment,
       mtd_net_revenue / nullif(mtd_budgeted_net_revenue, 0) AS net_attainment
FROM so_far
