-- Uses: routed_messages
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) AS hour_start,
       count(*) FILTER (outcome = 'processed') AS processed,
       count(*) FILTER (outcome = 'ignored') AS ignored,
       count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'failed') AS failed
FROM routed_messages GROUP BY hour_start
