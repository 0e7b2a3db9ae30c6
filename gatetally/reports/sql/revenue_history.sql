-- Uses: ticket_fact, legacy_fact_rows
WITH months AS (
    SELECT date_trunc('month', purchase_date)::DATE AS purchase_month, channel_group,
           count(*) AS tickets_sold, count(row_id) AS legacy_tickets,
           count(*) FILTER (NOT is_complimentary AND was_redeemed) AS tickets_redeemed,
           coalesce(sum(gross_price) FILTER (NOT is_complimentary), 0) AS gross_revenue,
           coalesce(sum(net_price) FILTER (NOT is_complimentary), 0) AS net_revenue
    FROM (FROM ticket_fact UNION ALL BY NAME FROM legacy_fact_rows)
    WHERE purchase_date IS NOT NULL GROUP BY ALL
)
SELECT months.*, earlier.tickets_sold AS prev_year_tickets_sold,
       earlier.net_revenue AS prev_year_net_revenue
FROM months LEFT JOIN months earlier
  ON earlier.channel_group = months.channel_group
 AND earlier.purchase_month = months.purchase_month - INTERVAL 1 YEAR
