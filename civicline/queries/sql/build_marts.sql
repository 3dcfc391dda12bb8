-- uses: complaints_daily, resolution_time_exact, open_requests, daily_health
SELECT mart, complaint_date, count(*) AS stored_rows, sum(covers)::BIGINT AS requests_covered
FROM (
    SELECT 'complaints_daily', complaint_date, total_requests FROM complaints_daily
    UNION ALL SELECT 'resolution_time', complaint_date, resolved_requests FROM resolution_time_exact
    UNION ALL SELECT 'open_requests', created_at::DATE, 1 FROM open_requests
    UNION ALL SELECT 'daily_health', complaint_date, row_count FROM daily_health
) AS stored (mart, complaint_date, covers)
GROUP BY ALL
