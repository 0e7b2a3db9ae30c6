-- Uses: current_tickets
SELECT used_as, id, count(*) AS tickets
FROM (SELECT 'channel' AS used_as, sales_channel_id AS id FROM current_tickets
      UNION ALL SELECT 'shop', undershop_id FROM current_tickets)
WHERE id IS NOT NULL GROUP BY ALL
