-- uses: stage_requests
SELECT created_at::DATE AS complaint_date, complaint_type, borough, agency, channel_type, status,
       count(*) AS total_requests,
       count(*) FILTER (status = 'CLOSED') AS closed_requests,
       count(*) FILTER (status = 'OPEN') AS open_requests,
       100 * count(*) FILTER (status = 'CLOSED') / count(*) AS close_rate_pct
FROM stage_requests
WHERE created_at >= '2025-01-01'
GROUP BY ALL
