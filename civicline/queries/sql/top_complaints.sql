-- uses: stage_requests
SELECT complaint_type, count(*) AS total_requests
FROM stage_requests
WHERE created_at >= '2025-06-01'
GROUP BY ALL
ORDER BY total_requests DESC, complaint_type NULLS LAST
LIMIT 10
