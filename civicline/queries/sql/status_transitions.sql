-- uses: timeline_versions
WITH spells AS (
    FROM timeline_versions
    WINDOW timeline AS (PARTITION BY unique_key ORDER BY updated_date)
    QUALIFY row_number() OVER timeline = 1 OR status IS DISTINCT FROM lag(status) OVER timeline
), moves AS (
    SELECT unique_key, agency, lag(status) OVER timeline AS from_status, status AS to_status,
           date_sub('hour', lag(updated_date::TIMESTAMP) OVER timeline, updated_date::TIMESTAMP)
               AS hours
    FROM spells
    WINDOW timeline AS (PARTITION BY unique_key ORDER BY updated_date)
)
SELECT agency, from_status, to_status,
       count(*) AS transitions, count(DISTINCT unique_key) AS requests,
       avg(hours) AS avg_wait_hours, max(hours) AS max_wait_hours
FROM moves
WHERE hours IS NOT NULL
GROUP BY ALL
