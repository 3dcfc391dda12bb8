-- uses: stage_requests
WITH counts AS (
    SELECT zip_code, complaint_type, count(*) AS requests
    FROM stage_requests
    WHERE created_at >= '2025-01-01' AND zip_code != '' AND complaint_type != ''
    GROUP BY ALL
)
SELECT zip_code,
       row_number() OVER (PARTITION BY zip_code ORDER BY requests DESC, complaint_type)::INTEGER
           AS type_rank,
       complaint_type, requests,
       requests / sum(requests) OVER (PARTITION BY zip_code) AS share,
       share / (sum(requests) OVER (PARTITION BY complaint_type) / sum(requests) OVER ()) AS lift
FROM counts
QUALIFY type_rank <= 3
