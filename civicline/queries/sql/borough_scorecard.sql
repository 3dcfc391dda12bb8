-- uses: resolved_requests
SELECT borough,
       count(*) AS total_requests,
       100 * count(*) FILTER (status = 'CLOSED') / count(*) AS close_rate_pct,
       count(hours) AS resolved_requests,
       avg(hours) AS avg_hours,
       count(*) FILTER (status = 'OPEN') AS open_requests,
       count(*) FILTER (status = 'OPEN' AND due_at < '2025-07-01 05:00') AS overdue_requests
FROM stage_requests
LEFT JOIN (SELECT row_id, hours FROM resolved_requests) USING (row_id)
WHERE created_at >= '2025-04-02' AND borough != 'UNSPECIFIED'
GROUP BY ALL
