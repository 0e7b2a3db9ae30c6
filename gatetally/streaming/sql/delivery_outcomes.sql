-- Uses: routed_messages
SELECT delivery_id, message_type, outcome, target, record_id FROM routed_messages
