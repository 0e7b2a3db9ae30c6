-- Uses: arrived_tickets, current_tickets
WITH delivered AS (
    SELECT DISTINCT ON (ticket_id) ticket_id, ingested_at, ingestion_batch_id,
           nullif(COLUMNS(['customer_id', 'customer_firstname', 'customer_lastname',
                           'customer_email', 'root_event_id', 'category_ref', 'cart_item_id',
                           'checkout_id', 'sales_channel_id', 'undershop_id', 'slot_id',
                           'slot_start_time']), ''),
           coalesce(COLUMNS(['transaction_id', 'barcode', 'secret', 'customer_name', 'event_id',
                             'ticket_type_id', 'ticket_name', 'category_name', 'status',
                             'ticket_type', 'delivery_type', 'origin', 'seller_id']), ''),
           coalesce(currency, 'USD') AS currency, coalesce(COLUMNS('_price$'), 0),
           coalesce(COLUMNS(['personalized', 'claimed', 'expired']), false),
           coalesce(COLUMNS(['created_at', 'updated_at']), ingested_at)
    FROM arrived_tickets WHERE way = 'message' ORDER BY ingested_at DESC, place DESC
)
FROM current_tickets ANTI JOIN delivered USING (ticket_id)
UNION ALL BY NAME
FROM delivered
