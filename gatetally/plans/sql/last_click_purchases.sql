-- Uses: web_purchases
SELECT DISTINCT ON (transaction_id)
       transaction_id, row_id, report_date, source, medium, campaign, default_channel_group
FROM web_purchases ORDER BY report_date DESC, row_id DESC
