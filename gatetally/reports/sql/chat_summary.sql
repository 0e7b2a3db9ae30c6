-- Uses: email_digest
SELECT *, 100 * (current_value - previous_value) / nullif(previous_value, 0) AS change_pct,
       if(change_pct IS NULL, 'grey', if(round(change_pct, 6) < 0, 'red', 'green')) AS colour
FROM (
    SELECT unnest(['tickets_sold', 'gross_revenue', 'net_revenue', 'redemptions']) AS metric,
           report_date,
           unnest([total_tickets_sold, gross_revenue, net_revenue, total_redemptions])
               AS current_value,
           unnest([prev_tickets_sold, prev_gross_revenue, prev_net_revenue, prev_redemptions])
               AS previous_value
    FROM email_digest
)
