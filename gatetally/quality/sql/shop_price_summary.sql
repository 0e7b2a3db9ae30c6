-- Uses: current_tickets, current_orders
SELECT level, coalesce(undershop_id, 'DIRECT') AS shop, count(*) AS records,
       coalesce(sum(real_price), 0) / records AS avg_real_price,
       coalesce(sum(regular_price), 0) / records AS avg_regular_price,
       if(avg_regular_price > 0, 100 * (avg_regular_price - avg_real_price) / avg_regular_price, 0)
           AS diff_pct
FROM (SELECT 'ticket' AS level, undershop_id, real_price, regular_price FROM current_tickets
      UNION ALL SELECT 'order', undershop_id, real_price, regular_price FROM current_orders)
GROUP BY level, shop
