-- uses: daily_health
SELECT complaint_date AS last_load_date, row_count AS todays_rows, row_count_7d_avg AS avg_rows_7d,
       deviation_from_avg_pct AS deviation_pct, missing_lat_pct, distinct_complaint_types
FROM daily_health
WHERE complaint_date = (SELECT max(complaint_date) FROM daily_health)
