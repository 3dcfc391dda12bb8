-- uses: stage_requests
WITH recent AS (FROM stage_requests WHERE created_at >= '2025-06-01')
SELECT channel_type,
       count(*) AS total_requests,
       (2000 * count(*) // (SELECT count(*) FROM recent) + 1) // 2 / 10 AS share_pct
FROM recent
GROUP BY channel_type
ORDER BY total_requests DESC, channel_type NULLS LAST
