-- uses: full_refresh_load
WITH labelled AS (
    SELECT unnest(['daily_totals', 'top_complaints', 'borough_totals', 'channel_mix']) AS report,
           unnest([created_date::DATE::VARCHAR, upper(trim(complaint_type, ' ')),
                   upper(trim(borough, ' ')), trim(open_data_channel_type, ' ')]) AS label
    FROM full_refresh_load
    WHERE created_date >= '2025-06-08'
)
SELECT report, label, count(*) AS total_requests
FROM labelled
WHERE report != 'borough_totals' OR label != 'UNSPECIFIED'
GROUP BY report, label
QUALIFY report != 'top_complaints'
     OR row_number() OVER (PARTITION BY report ORDER BY count(*) DESC, label NULLS LAST) <= 10
