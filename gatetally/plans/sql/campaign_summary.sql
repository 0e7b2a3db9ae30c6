-- Uses: campaign_results
SELECT * EXCLUDE (is_lifetime, report_date, source, medium) FROM campaign_results WHERE is_lifetime
