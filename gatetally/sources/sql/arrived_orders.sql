-- Order documents as raw rows, with null for whatever they lack.
-- Uses: arrived_documents
SELECT record_id AS transaction_id, d ->> 'sellerId' AS seller_id,
       d ->> 'customerId' AS customer_id, d ->> 'eventId' AS event_id,
       d ->> 'name' AS customer_name, d ->> 'prename' AS customer_firstname,
       d ->> 'lastname' AS customer_lastname, d ->> 'email' AS customer_email,
       d ->> 'phone' AS customer_phone, d ->> 'street' AS customer_street,
       d ->> 'city' AS customer_city, d ->> 'state' AS customer_state,
       d ->> 'country' AS customer_country, d ->> 'postal' AS customer_postal,
       coalesce(json_array_length(d, '$.tickets'), 0)::BIGINT AS ticket_count,
       d ->> 'currency' AS currency, (d ->> 'regularPrice')::DOUBLE AS regular_price,
       (d ->> 'realPrice')::DOUBLE AS real_price, (d ->> 'paymentCharge')::DOUBLE AS payment_charge,
       (d ->> 'innerCharge')::DOUBLE AS inner_charge, (d ->> 'outerCharge')::DOUBLE AS outer_charge,
       d ->> 'paymentMethod' AS payment_method, d ->> 'paymentStatus' AS payment_status,
       d ->> 'status' AS status, d ->> 'origin' AS origin,
       d ->> 'salesChannelId' AS sales_channel_id, d ->> 'underShop' AS undershop_id,
       d ->> 'checkoutId' AS checkout_id, (d ->> 'taxRate')::DOUBLE AS tax_rate,
       CASE json_type(d, '$.tickets') WHEN 'ARRAY' THEN d ->> 'tickets' ELSE '[]' END
           AS tickets_json,
       (d ->> 'createdAt')::TIMESTAMPTZ AS created_at,
       (d ->> 'updatedAt')::TIMESTAMPTZ AS updated_at,
       ingested_at, ingestion_batch_id, way, place, item_no
FROM arrived_documents WHERE feed = 'transactions'
