-- Uses: current_tickets
SELECT sales_channel_id, coalesce(undershop_id, '(none)') AS shop, count(*) AS tickets,
       avg(real_price) AS avg_real_price, (round(avg(real_price), 6) < 43) IS TRUE AS is_low_price
FROM current_tickets
WHERE sales_channel_id IN ('sch-web', 'sch-internal-booking')
GROUP BY sales_channel_id, shop
