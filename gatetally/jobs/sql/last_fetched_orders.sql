-- Uses: arrived_orders
SELECT DISTINCT ON (transaction_id) * EXCLUDE (way, place, item_no)
FROM arrived_orders WHERE way = 'fetch' ORDER BY ingested_at DESC, place DESC, item_no DESC
