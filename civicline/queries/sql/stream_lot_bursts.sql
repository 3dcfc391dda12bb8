WITH reports AS (
    SELECT DISTINCT unique_key, bbl, created_date
    FROM request_feed
    WHERE unique_key IS NOT NULL AND bbl IS NOT NULL AND created_date IS NOT NULL
), gaps AS (
    SELECT *, lag(created_date) OVER (PARTITION BY bbl ORDER BY created_date) AS before
    FROM reports
), bursts AS (
    SELECT *, count(*) FILTER (created_date > before + INTERVAL 60 MINUTES)
                  OVER (PARTITION BY bbl ORDER BY created_date) AS burst
    FROM gaps
)
SELECT bbl, min(created_date) AS first_created, max(created_date) AS last_created,
       count(*) AS reports
FROM bursts
GROUP BY bbl, burst
HAVING count(*) >= 2
