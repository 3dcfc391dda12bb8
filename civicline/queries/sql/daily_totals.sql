-- uses: stage_requests
SELECT created_at::DATE AS complaint_date,
       count(*) AS total_requests,
       count(*) FILTER (status = 'CLOSED') AS closed_requests,
       count(*) FILTER (status = 'OPEN') AS open_requests
FROM stage_requests
WHERE created_at >= '2025-06-01'
GROUP BY ALL
ORDER BY complaint_date
