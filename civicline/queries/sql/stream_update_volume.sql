-- uses: cleaned_deliveries
SELECT window_start, window_start + INTERVAL 24 HOURS AS window_end, agency,
       count(*) AS updates,
       count(*) FILTER (status = 'CLOSED') AS closing_updates
FROM (
    SELECT agency, status,
           time_bucket(INTERVAL 6 HOURS, updated_date) - to_hours(unnest([0, 6, 12, 18]))
               AS window_start
    FROM cleaned_deliveries
    WHERE updated_date IS NOT NULL
)
GROUP BY ALL
