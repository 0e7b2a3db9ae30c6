-- Uses: arrived_orders, current_orders
WITH delivered AS (
    SELECT DISTINCT ON (transaction_id)
           transaction_id, ticket_count, tickets_json, ingested_at, ingestion_batch_id,
           nullif(COLUMNS(['customer_phone', 'customer_street', 'customer_city', 'customer_state',
                           'customer_country', 'customer_postal', 'sales_channel_id',
                           'undershop_id', 'checkout_id']), ''),
           coalesce(COLUMNS(['seller_id', 'customer_id', 'event_id', 'customer_name',
                             'customer_firstname', 'customer_lastname', 'customer_email',
                             'payment_method', 'payment_status', 'status', 'origin']), ''),
           coalesce(currency, 'USD') AS currency, coalesce(COLUMNS('_(price|charge|rate)$'), 0),
           coalesce(COLUMNS(['created_at', 'updated_at']), ingested_at)
    FROM arrived_orders WHERE way = 'message' ORDER BY ingested_at DESC, place DESC
)
FROM current_orders ANTI JOIN delivered USING (transaction_id)
UNION ALL BY NAME
FROM delivered
