-- uses: staged_ranges, complaints_daily, resolution_time_exact, daily_health
WITH verdicts (model, column_name, in_range) AS (
    SELECT 'staging', column_name, in_range FROM staged_ranges
    UNION ALL
    SELECT 'complaints_daily', unnest(['total_requests', 'close_rate_pct']),
           unnest([total_requests >= 0, close_rate_pct BETWEEN 0 AND 100])
    FROM complaints_daily
    UNION ALL
    SELECT 'resolution_time', 'avg_hours_to_close', avg_hours_to_close BETWEEN 0 AND 8760
    FROM resolution_time_exact
    UNION ALL
    SELECT 'daily_health', 'row_count', row_count >= 0 FROM daily_health
), checks (model, column_name, required_share) AS (
    VALUES ('staging', 'created_at', 1), ('staging', 'latitude', 0.9),
           ('staging', 'longitude', 0.9), ('complaints_daily', 'total_requests', 1),
           ('complaints_daily', 'close_rate_pct', 0.99),
           ('resolution_time', 'avg_hours_to_close', 1), ('daily_health', 'row_count', 1)
)
SELECT model, column_name,
       count(in_range) AS values_checked,
       count(*) FILTER (NOT in_range) AS failures,
       if(values_checked - failures >= required_share * values_checked, 'pass', 'fail') AS status
FROM checks
LEFT JOIN verdicts USING (model, column_name)
GROUP BY model, column_name, required_share
