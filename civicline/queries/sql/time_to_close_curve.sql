-- uses: stage_requests
WITH lives AS (
    SELECT complaint_type,
           (status = 'CLOSED' AND closed_at <= '2025-07-01 05:00') IS TRUE AS is_closure,
           if(is_closure, closed_at, '2025-07-01 05:00') AS lasted_until,
           date_sub('hour', created_at::TIMESTAMP, lasted_until::TIMESTAMP) // 24 AS age_days
    FROM stage_requests
    WHERE created_at BETWEEN '2025-01-01' AND '2025-07-01 05:00'
      AND (status IS DISTINCT FROM 'CLOSED' OR closed_at > created_at)
), steps AS (
    SELECT complaint_type, age_days,
           (SELECT count(*) FROM lives AS other
            WHERE other.complaint_type IS NOT DISTINCT FROM lives.complaint_type
              AND other.age_days >= lives.age_days) AS at_risk,
           count(*) AS closures
    FROM lives
    WHERE is_closure
    GROUP BY complaint_type, age_days
)
SELECT *,
       product(1 - closures / at_risk) OVER (PARTITION BY complaint_type ORDER BY age_days)
           AS unresolved_share
FROM steps
