-- Uses: last_click_purchases, current_orders
SELECT report_date, count(*) AS purchases, count(*) FILTER (orders > 0) AS matched_purchases,
       count(*) FILTER (orders > 1) AS purchases_with_several_orders,
       matched_purchases / purchases AS match_rate
FROM (SELECT report_date,
             (SELECT count(*) FROM current_orders WHERE checkout_id = click.transaction_id)
                 AS orders
      FROM last_click_purchases click)
GROUP BY report_date
