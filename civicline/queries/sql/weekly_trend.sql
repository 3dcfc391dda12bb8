-- uses: stage_requests
SELECT created_at::DATE - dayofweek(created_at)::INTEGER AS week,
       complaint_type,
       count(*) AS requests
FROM stage_requests
WHERE created_at >= '2025-04-02'
GROUP BY ALL
