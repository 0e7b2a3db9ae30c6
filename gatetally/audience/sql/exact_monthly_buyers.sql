-- Uses: known_buyer_tickets
SELECT purchase_month, coalesce(channel_group, 'All') AS channel_group, count(*) AS tickets,
       count(DISTINCT customer_email_hash) AS buyers
FROM (SELECT *, date_trunc('month', purchase_date)::DATE AS purchase_month
      FROM known_buyer_tickets) t
WHERE purchase_date IS NOT NULL
GROUP BY purchase_month, ROLLUP (t.channel_group)
