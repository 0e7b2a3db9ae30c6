WITH first_loads AS (
    SELECT feed, floor((floor(epoch(min(ingested_at))) - floor(epoch(min(created_at)))) / 86400)
                     ::BIGINT AS days_late
    FROM (SELECT 'tickets' AS feed, ticket_id AS id, created_at, ingested_at FROM raw_tickets
          UNION ALL
          SELECT 'transactions', transaction_id, created_at, ingested_at FROM raw_transactions
          UNION ALL
          SELECT 'scans', scan_id, created_at, ingested_at FROM raw_scans)
    GROUP BY feed, id
)
SELECT DISTINCT feed, days_late, count(*) OVER (PARTITION BY feed, days_late) AS records,
       cume_dist() OVER (PARTITION BY feed ORDER BY days_late) AS cumulative_share
FROM first_loads WHERE days_late IS NOT NULL
