-- uses: cleaned_deliveries
WITH versions AS (
    SELECT DISTINCT ON (unique_key, updated_date)
           unique_key, complaint_type, updated_date::TIMESTAMP AS updated
    FROM cleaned_deliveries
    WHERE unique_key IS NOT NULL AND updated_date IS NOT NULL AND complaint_type != ''
    ORDER BY delivery_id DESC
), takeovers AS (
    FROM versions
    WINDOW timeline AS (PARTITION BY unique_key ORDER BY updated)
    QUALIFY complaint_type IS DISTINCT FROM lag(complaint_type) OVER timeline
), handoffs AS (
    SELECT unique_key, lag(complaint_type) OVER timeline AS from_complaint_type,
           complaint_type AS to_complaint_type,
           date_sub('hour', lag(updated) OVER timeline, updated) AS hours
    FROM takeovers
    WINDOW timeline AS (PARTITION BY unique_key ORDER BY updated)
)
SELECT from_complaint_type, to_complaint_type,
       count(*) AS handoffs, count(DISTINCT unique_key) AS requests, avg(hours) AS avg_hours_held
FROM handoffs
WHERE from_complaint_type IS NOT NULL
GROUP BY ALL
