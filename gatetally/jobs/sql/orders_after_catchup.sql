-- Uses: last_fetched_orders
FROM last_fetched_orders
UNION ALL
FROM raw_transactions ANTI JOIN last_fetched_orders USING (transaction_id)
