-- Ticket documents as raw rows, with null for whatever they lack.
-- Uses: arrived_documents
SELECT record_id AS ticket_id, d ->> 'transactionId' AS transaction_id,
       d ->> 'barcode' AS barcode, d ->> 'secret' AS secret, d ->> 'customerId' AS customer_id,
       d ->> 'name' AS customer_name, d ->> 'firstname' AS customer_firstname,
       d ->> 'lastname' AS customer_lastname, d ->> 'email' AS customer_email,
       d ->> 'eventId' AS event_id, d ->> 'rootEventId' AS root_event_id,
       d ->> 'ticketTypeId' AS ticket_type_id, d ->> 'ticketName' AS ticket_name,
       d ->> 'categoryName' AS category_name, d ->> 'categoryRef' AS category_ref,
       (d ->> 'realPrice')::DOUBLE AS real_price, (d ->> 'regularPrice')::DOUBLE AS regular_price,
       d ->> 'currency' AS currency, d ->> 'status' AS status, d ->> 'type' AS ticket_type,
       d ->> 'deliveryType' AS delivery_type, d ->> 'cartItemId' AS cart_item_id,
       d ->> 'checkoutId' AS checkout_id, d ->> 'origin' AS origin,
       d ->> 'salesChannelId' AS sales_channel_id, d ->> 'underShopId' AS undershop_id,
       d ->> 'sellerId' AS seller_id, d ->> 'slotId' AS slot_id,
       d ->> 'slotStartTime' AS slot_start_time, (d ->> 'personalized')::BOOLEAN AS personalized,
       (d ->> 'claimed')::BOOLEAN AS claimed, (d ->> 'expired')::BOOLEAN AS expired,
       (d ->> 'createdAt')::TIMESTAMPTZ AS created_at,
       (d ->> 'updatedAt')::TIMESTAMPTZ AS updated_at,
       ingested_at, ingestion_batch_id, way, place, item_no
FROM arrived_documents WHERE feed = 'tickets'
