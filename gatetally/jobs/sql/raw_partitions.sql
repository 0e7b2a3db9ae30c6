-- Uses: stored_records
SELECT 'raw_' || feed AS table_name, timezone('UTC', filed_at)::DATE AS partition_date,
       count(*) AS row_count, count(DISTINCT record_id) AS distinct_ids,
       max(ingested_at) AS last_ingested_at
FROM stored_records GROUP BY ALL
