-- Every account passes the least id that it knows on through its addresses until nothing changes.
-- Uses: current_orders
WITH RECURSIVE uses AS (
    SELECT customer_id,
           nullif(lower(regexp_replace(customer_email, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')),
                  '') AS email
    FROM current_orders WHERE customer_id <> ''
), least_known(customer_id, visitor_id) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, customer_id FROM uses
    UNION ALL
    SELECT uses.customer_id, min(offered)
    FROM (SELECT email, min(visitor_id) AS offered
          FROM least_known JOIN uses USING (customer_id) GROUP BY email)
    JOIN uses USING (email)
    JOIN recurring.least_known so_far ON so_far.customer_id = uses.customer_id
    WHERE offered < so_far.visitor_id
    GROUP BY uses.customer_id
)
SELECT customer_id, visitor_id, count(*) OVER visitor AS accounts,
       (sum(count(*)) OVER visitor)::BIGINT AS orders
FROM uses JOIN least_known USING (customer_id)
GROUP BY customer_id, visitor_id
WINDOW visitor AS (PARTITION BY visitor_id)
