-- Uses: page_documents
SELECT feed, field.key AS field_name, count(*) AS documents,
       CASE WHEN feed = 'tickets' THEN field_name NOT IN (
           '_id', 'transactionId', 'barcode', 'secret', 'customerId', 'name', 'firstname',
           'lastname', 'email', 'eventId', 'rootEventId', 'ticketTypeId', 'ticketName',
           'categoryName', 'categoryRef', 'realPrice', 'regularPrice', 'currency', 'status', 'type',
           'deliveryType', 'cartItemId', 'checkoutId', 'origin', 'salesChannelId', 'underShopId',
           'sellerId', 'slotId', 'slotStartTime', 'personalized', 'claimed', 'expired', 'createdAt',
           'updatedAt', 'checkoutItemId', 'triggeredBy', 'addOns', 'entryPermissions',
           'capabilities', 'history', 'street', 'city', 'state', 'country', 'postal', 'posId',
           'company', '__v', 'id'
       ) END AS is_unexpected,
       count(*) FILTER (field.key ILIKE '%dist%' OR starts_with(field.value::VARCHAR, '"dist_'))
           AS distributor_hits
FROM page_documents, json_each(document) field
WHERE feed IN ('tickets', 'transactions')
GROUP BY feed, field_name
