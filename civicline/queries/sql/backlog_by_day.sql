-- uses: stage_requests
WITH lives AS (
    SELECT agency, created_at::DATE AS began,
           if(status = 'CLOSED', greatest(created_at, closed_at)::DATE, 'infinity') AS ended,
           count(*) AS requests
    FROM stage_requests
    WHERE created_at IS NOT NULL AND (status IS DISTINCT FROM 'CLOSED' OR closed_at IS NOT NULL)
    GROUP BY ALL
)
SELECT agency, backlog_date,
       sum(if(began = backlog_date, requests, 0))::BIGINT AS opened,
       sum(if(ended = backlog_date, requests, 0))::BIGINT AS closed,
       sum(if(began <= backlog_date AND ended > backlog_date, requests, 0))::BIGINT AS backlog
FROM (SELECT *, DATE '2025-01-01' + unnest(range(181))::INTEGER AS backlog_date FROM lives)
GROUP BY ALL
