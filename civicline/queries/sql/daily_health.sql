-- uses: stage_requests
WITH days AS (
    SELECT created_at::DATE AS complaint_date,
           count(*) AS row_count,
           count(DISTINCT complaint_type) AS distinct_complaint_types,
           count(*) - count(latitude) AS missing_lat_count,
           count(*) - count(nullif(borough, 'UNSPECIFIED')) AS unspecified_borough_count
    FROM stage_requests
    WHERE created_at >= '2025-01-01'
    GROUP BY ALL
), weeks AS (
    SELECT *, list(row_count) OVER (ORDER BY complaint_date ROWS 6 PRECEDING) AS week FROM days
)
SELECT complaint_date, row_count,
       week[-2] AS prev_day_row_count,
       ((2 * list_sum(week) + len(week)) // (2 * len(week)))::DOUBLE AS row_count_7d_avg,
       distinct_complaint_types, missing_lat_count, unspecified_borough_count,
       (20000 * missing_lat_count + row_count) // (2 * row_count) / 100 AS missing_lat_pct,
       (20000 * abs(row_count * len(week) - list_sum(week)) + list_sum(week))
           // (2 * list_sum(week)) / 100 AS deviation_from_avg_pct
FROM weeks
