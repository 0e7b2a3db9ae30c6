-- The register after its first check.
SELECT DISTINCT ON (sales_channel_id) sales_channel_id,
       TIMESTAMPTZ '2026-09-15 12:00:00+00' AS first_seen_at,
       count(*) OVER (PARTITION BY sales_channel_id) AS ticket_count,
       ticket_id AS sample_ticket_id, real_price AS sample_price, false AS resolved
FROM raw_tickets ANTI JOIN partners USING (sales_channel_id)
WHERE sales_channel_id IS NOT NULL
ORDER BY ticket_id, real_price NULLS FIRST
