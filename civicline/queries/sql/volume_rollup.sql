-- uses: stage_requests
WITH located AS (
    SELECT stage_requests.*, bbl, date_trunc('month', created_at)::DATE AS created_month
    FROM stage_requests JOIN requests USING (row_id)
    WHERE created_at >= '2025-01-01'
)
SELECT grouping(created_month, borough, agency)::INTEGER AS rolled_up,
       created_month, borough, agency,
       count(*) AS total_requests,
       count(*) FILTER (status = 'CLOSED') AS closed_requests,
       count(DISTINCT bbl) AS distinct_lots
FROM located
GROUP BY CUBE (created_month, borough, agency)
HAVING count(*) > 0
