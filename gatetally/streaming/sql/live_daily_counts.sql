-- Uses: routed_messages
WITH sales AS (
    SELECT coalesce((payload ->> 'createdAt')::TIMESTAMPTZ, received_at) AS happened_at,
           record_id AS sold
    FROM routed_messages WHERE message_type = 'ticket.created' AND record_id <> ''
), entries AS (
    SELECT coalesce((payload ->> 'time')::TIMESTAMPTZ, received_at) AS happened_at,
           record_id AS scan, nullif(payload ->> 'ticketId', '') AS scanned
    FROM routed_messages
    WHERE message_type = 'scan.created' AND record_id <> ''
      AND (payload ->> 'type') = 'checkin' AND (payload ->> 'scanResult') = 'approved'
)
SELECT timezone('America/New_York', happened_at)::DATE AS report_date,
       count(DISTINCT sold) AS tickets_sold, count(DISTINCT scan) AS checkin_scans,
       count(DISTINCT scanned) AS tickets_scanned
FROM (FROM sales UNION ALL BY NAME FROM entries) GROUP BY report_date
