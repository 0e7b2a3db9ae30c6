-- Uses: current_tickets
WITH sold AS (
    SELECT *, coalesce(undershop_id, 'DIRECT') AS shop
    FROM current_tickets
    WINDOW of_type AS (PARTITION BY ticket_type_id)
    QUALIFY count(DISTINCT real_price) OVER of_type > 1 AND count(DISTINCT shop) OVER of_type > 1
)
SELECT ticket_type_id, shop, count(*) AS tickets,
       list_sort(list_distinct(list(real_price))) AS real_prices,
       list_sort(list_distinct(list(regular_price))) AS regular_prices
FROM sold GROUP BY ALL
