-- The two budget sheets as one row per day.
-- Uses: sheet_cells
WITH days AS (
    SELECT file_name, cells, try_strptime(cells[1] || '/2026', '%m/%d/%Y')::DATE AS budget_date
    FROM sheet_cells
    WHERE line_no >= 3 AND budget_date IS NOT NULL
      AND len(cells) >= CASE file_name WHEN 'budget_tickets.csv' THEN 10
                                       WHEN 'budget_redemptions.csv' THEN 5 END
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_name, budget_date)
), numbers AS (
    SELECT budget_date, file_name = 'budget_tickets.csv' AS is_sales,
           TRY_CAST(regexp_replace(cells[5], '[^0-9]', '', 'g') AS BIGINT) AS planned,
           TRY_CAST(regexp_replace(cells[10], '[^0-9.]', '', 'g') AS DOUBLE) AS money
    FROM days
)
SELECT budget_date,
       max(planned) FILTER (is_sales) AS budgeted_tickets_sold,
       max(planned) FILTER (NOT is_sales) AS budgeted_redemptions,
       max(money) FILTER (is_sales) AS budgeted_net_revenue
FROM numbers GROUP BY budget_date
