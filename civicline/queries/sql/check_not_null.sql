-- uses: complaints_daily, resolution_time_exact, open_requests, daily_health
WITH counts (model, column_name, rows_checked, filled) AS (
    SELECT 'raw', unnest(['unique_key', 'created_date', 'updated_date', 'complaint_type']),
           count(*),
           unnest([count(unique_key), count(created_date), count(updated_date),
                   count(complaint_type)])
    FROM requests
    UNION ALL
    SELECT 'staging', unnest(['unique_key', 'created_at', 'status', 'complaint_type']), count(*),
           unnest([count(unique_key), count(created_at), count(status), count(complaint_type)])
    FROM stage_requests
    UNION ALL
    SELECT 'complaints_daily', unnest(['complaint_date', 'total_requests']), count(*),
           unnest([count(complaint_date), count(total_requests)])
    FROM complaints_daily
    UNION ALL
    SELECT 'resolution_time', 'median_hours_to_close', count(*), count(median_hours_to_close)
    FROM resolution_time_exact
    UNION ALL
    SELECT 'open_requests', unnest(['unique_key', 'age_bucket']), count(*),
           unnest([count(unique_key), count(age_bucket)])
    FROM open_requests
    UNION ALL
    SELECT 'daily_health', unnest(['complaint_date', 'row_count']), count(*),
           unnest([count(complaint_date), count(row_count)])
    FROM daily_health
)
SELECT model, column_name, rows_checked, rows_checked - filled AS failures,
       if(failures > 0, 'fail', 'pass') AS status
FROM counts
