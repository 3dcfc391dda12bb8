-- uses: daily_health
SELECT complaint_date, row_count, row_count_7d_avg, deviation_from_avg_pct
FROM daily_health
WHERE deviation_from_avg_pct > 30
ORDER BY complaint_date DESC
LIMIT 10
