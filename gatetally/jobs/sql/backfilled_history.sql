-- Uses: arrived_tickets, arrived_orders, arrived_scans
WITH fetched AS (
    SELECT *, (epoch_us(created_at) - epoch_us(TIMESTAMPTZ '2025-10-15 12:00:00+00'))
                  // 604800000000 AS week
    FROM (SELECT 'tickets' AS feed, ticket_id AS record_id, * FROM arrived_tickets
          UNION ALL BY NAME
          SELECT 'transactions' AS feed, transaction_id AS record_id, * FROM arrived_orders
          UNION ALL BY NAME
          SELECT 'scans' AS feed, scan_id AS record_id, * FROM arrived_scans)
    WHERE way = 'fetch' AND (feed = 'scans' OR (created_at >= TIMESTAMPTZ '2025-10-15 12:00:00+00'
                                            AND created_at < TIMESTAMPTZ '2026-09-15 12:00:00+00'))
)
SELECT place AS page_id, item_no, feed, record_id,
       'backfill-' || if(feed = 'scans', feed, (DATE '2025-10-15' + 7 * week::INTEGER)::VARCHAR)
           AS ingestion_batch_id,
       created_at, sales_channel_id, coalesce(customer_name, '') AS customer_name,
       coalesce(seller_id, '') AS seller_id,
       if(feed = 'scans', NULL, coalesce(status, '')) AS status,
       if(feed = 'scans', NULL, coalesce(currency, 'USD')) AS currency,
       if(feed = 'scans', NULL, coalesce(real_price, 0)) AS real_price, ticket_count
FROM fetched
