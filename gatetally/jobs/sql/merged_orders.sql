-- Uses: current_orders, last_fetched_orders
SELECT *, if(transaction_id IN (SELECT transaction_id FROM raw_transactions), 'updated', 'inserted')
              AS action
FROM last_fetched_orders
UNION ALL
SELECT *, 'kept' FROM current_orders ANTI JOIN last_fetched_orders USING (transaction_id)
