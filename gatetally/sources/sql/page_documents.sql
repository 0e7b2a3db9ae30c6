-- The documents on the fetched pages.
WITH lists AS (
    SELECT *, TRY_CAST(body AS JSON) AS page,
           CASE WHEN (page ->> '$.rows') IS NULL THEN page -> '$.docs[*]'
                ELSE page -> '$.rows[*]' END AS elements
    FROM api_pages
), items AS (
    SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1)::INTEGER AS item_no
    FROM lists
)
SELECT page_id, item_no, feed, batch_id, fetched_at,
       element ->> '$._id' AS record_id, element::VARCHAR AS document
FROM items
