-- Uses: daily_combined_summary
SELECT report_date, isoyear(report_date)::INTEGER AS iso_year,
       week(report_date)::INTEGER AS iso_week, dayofweek(report_date)::INTEGER + 1 AS day_of_week,
       dayname(report_date) AS day_name, iso_week * 10 + day_of_week AS sort_key,
       * EXCLUDE (report_date, paid_checkins, comp_checkins)
FROM daily_combined_summary
