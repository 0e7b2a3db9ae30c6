-- Uses: current_orders
WITH items AS (
    SELECT transaction_id, undershop_id, unnest(elements) AS item,
           generate_subscripts(elements, 1)::INTEGER AS line_no
    FROM (SELECT *, TRY_CAST(tickets_json AS JSON) -> '$[*]' AS elements FROM current_orders)
)
SELECT transaction_id, line_no, coalesce(undershop_id, 'DIRECT') AS shop,
       item ->> 'ticketTypeId' AS ticket_type_id, item ->> 'name' AS name,
       (item ->> 'amount')::BIGINT AS amount, (item ->> 'price')::DOUBLE AS price,
       (item ->> 'netPrice')::DOUBLE AS net_price, price - net_price AS price_diff,
       CASE WHEN price_diff IS NOT NULL THEN if(price > 0, 100 * price_diff / price, 0) END
           AS diff_pct,
       price IS DISTINCT FROM net_price AS is_mismatch
FROM items
