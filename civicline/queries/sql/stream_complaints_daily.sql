-- uses: current_versions
SELECT created_date::DATE AS complaint_date, complaint_type, borough, agency,
       trim(open_data_channel_type, ' ') AS channel_type, status,
       count(*) AS total_requests,
       count(*) FILTER (status = 'CLOSED') AS closed_requests,
       count(*) FILTER (status = 'OPEN') AS open_requests,
       100 * count(*) FILTER (status = 'CLOSED') / count(*) AS close_rate_pct
FROM current_versions
WHERE created_date >= '2025-01-01'
GROUP BY ALL
