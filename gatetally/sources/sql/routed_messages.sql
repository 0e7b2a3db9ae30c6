-- Each delivery with its outcome, its target and the document that it carries.
WITH opened AS (
    SELECT delivery_id, received_at, TRY_CAST(body AS JSON) AS message,
           message ->> '$.type' AS message_type,
           CASE WHEN message_type IN ('ticket.created', 'ticket.updated') THEN 'ticket'
                WHEN message_type IN ('transaction.complete', 'transaction.canceled',
                                      'transaction.partiallyCanceled') THEN 'transaction'
                WHEN message_type = 'scan.created' THEN 'scan'
                WHEN message_type IN ('event.created', 'event.updated') THEN 'event' END AS kind
    FROM webhook_messages
), sorted_out AS (
    SELECT *,
           CASE WHEN kind IN ('scan', 'event') AND (message ->> ('$.data.' || kind)) IS NULL
                THEN message -> '$.data' ELSE message -> ('$.data.' || kind) END AS payload,
           CASE WHEN coalesce(message_type, '') = '' OR (message ->> '$.data') IS NULL
                THEN 'rejected'
                WHEN kind IS NULL THEN 'ignored'
                WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'failed'
                ELSE 'processed' END AS outcome
    FROM opened
)
SELECT delivery_id, received_at, message_type, outcome, payload,
       CASE WHEN outcome <> 'rejected' THEN kind || 's' END AS target,
       CASE WHEN outcome = 'processed' THEN coalesce(payload ->> '$._id', '') END AS record_id
FROM sorted_out
