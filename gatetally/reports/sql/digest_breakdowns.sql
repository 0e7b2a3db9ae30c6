-- Uses: ticket_fact, ticket_channel_group
WITH sold AS (
    FROM ticket_fact JOIN ticket_channel_group USING (ticket_id, channel_group)
    WHERE purchase_date = DATE '2026-08-31'
), listed AS (
    SELECT breakdown, label, count(*) AS tickets_sold,
           coalesce(sum(gross_price), 0) AS gross_revenue,
           coalesce(sum(net_price), 0) AS net_revenue
    FROM (SELECT 'event' AS breakdown, coalesce(event_name, 'Other') AS label, *
          FROM sold WHERE NOT is_complimentary
          UNION ALL SELECT 'channel', channel_bucket, * FROM sold)
    GROUP BY ALL
)
SELECT *, if(sum(net_revenue) OVER whole > 0, 100 * net_revenue / sum(net_revenue) OVER whole, 0)
              AS pct_of_total
FROM listed WINDOW whole AS (PARTITION BY breakdown)
