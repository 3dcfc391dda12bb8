-- uses: daily_health
SELECT complaint_date, row_count, row_count_7d_avg, deviation_from_avg_pct, missing_lat_pct,
       distinct_complaint_types, unspecified_borough_count
FROM daily_health
QUALIFY rank() OVER (ORDER BY complaint_date DESC) <= 30
ORDER BY complaint_date DESC
