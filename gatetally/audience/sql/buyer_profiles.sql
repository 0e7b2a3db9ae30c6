-- Uses: known_buyer_tickets
SELECT customer_email_hash, (DATE '2026-09-01' - max(purchase_date))::INTEGER AS recency_days,
       count(DISTINCT transaction_id) AS orders, coalesce(sum(net_price), 0) AS net_spend
FROM known_buyer_tickets WHERE purchase_date <= DATE '2026-09-01' GROUP BY customer_email_hash
