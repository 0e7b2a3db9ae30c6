-- Uses: current_tickets, order_line_items
SELECT count(*) FILTER (direct) AS direct_tickets,
       count(*) FILTER (direct AND same) AS direct_matches,
       100 * direct_matches / greatest(direct_tickets, 1) AS direct_match_pct,
       count(*) FILTER (NOT direct) AS shop_tickets,
       count(*) FILTER (NOT direct AND same) AS shop_matches,
       100 * shop_matches / greatest(shop_tickets, 1) AS shop_match_pct,
       CASE WHEN direct_matches < direct_tickets THEN 'direct_too'
            WHEN shop_matches < shop_tickets THEN 'shops_only' ELSE 'none' END AS verdict,
       (SELECT count(*) FROM order_line_items) AS line_items,
       (SELECT count(*) FROM order_line_items WHERE is_mismatch) AS line_item_mismatches
FROM (SELECT coalesce(undershop_id, '') = '' AS direct,
             real_price IS NOT DISTINCT FROM regular_price AS same
      FROM current_tickets)
