-- uses: stage_requests
SELECT agency, date_trunc('month', due_at)::DATE AS due_month,
       count(*) AS due_requests,
       count(*) FILTER (status = 'CLOSED' AND closed_at <= due_at) AS on_time,
       count(*) FILTER (status = 'CLOSED' AND closed_at > due_at) AS closed_late,
       count(*) FILTER (status IS DISTINCT FROM 'CLOSED' OR closed_at IS NULL) AS outstanding,
       100 * on_time / due_requests AS on_time_pct
FROM stage_requests
WHERE created_at >= '2025-01-01' AND due_at < '2025-07-01 05:00'
GROUP BY agency, due_month
