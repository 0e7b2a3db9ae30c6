-- Uses: campaign_results
SELECT * EXCLUDE (is_lifetime) RENAME (report_date AS purchase_date)
FROM campaign_results WHERE NOT is_lifetime
