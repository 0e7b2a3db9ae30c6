-- The dated search rows that no later fetch covers.
-- Uses: page_documents
WITH dated AS (
    SELECT *, document::JSON AS d,
           CASE WHEN regexp_full_match(d ->> '$.keys[0]', '\d{4}-\d\d-\d\d')
                THEN TRY_CAST(d ->> '$.keys[0]' AS DATE) END AS report_date
    FROM page_documents WHERE feed = 'search'
)
SELECT page_id, item_no, report_date,
       coalesce(d ->> '$.keys[1]', '') AS query, coalesce(d ->> '$.keys[2]', '') AS page,
       coalesce(d ->> '$.keys[3]', '') AS device, coalesce(d ->> '$.keys[4]', '') AS country,
       coalesce((d ->> 'clicks')::BIGINT, 0) AS clicks,
       coalesce((d ->> 'impressions')::BIGINT, 0) AS impressions,
       coalesce((d ->> 'ctr')::DOUBLE, 0) AS ctr,
       coalesce((d ->> 'position')::DOUBLE, 0) AS avg_position, batch_id AS ingestion_batch_id
FROM dated
WHERE report_date IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM api_pages later
    WHERE later.feed = 'search' AND later.fetched_at > dated.fetched_at
      AND dated.report_date BETWEEN later.range_start AND later.range_end
)
