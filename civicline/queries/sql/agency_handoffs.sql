-- uses: cleaned_deliveries
WITH versions AS (
    SELECT DISTINCT ON (unique_key, updated_date)
           unique_key, agency, updated_date::TIMESTAMP AS updated
    FROM cleaned_deliveries
    WHERE unique_key IS NOT NULL AND updated_date IS NOT NULL AND agency != ''
    ORDER BY delivery_id DESC
), takeovers AS (
    FROM versions
    QUALIFY agency IS DISTINCT FROM lag(agency) OVER (PARTITION BY unique_key ORDER BY updated)
), handoffs AS (
    SELECT unique_key, lag(agency) OVER timeline AS from_agency, agency AS to_agency,
           date_sub('hour', lag(updated) OVER timeline, updated) AS hours
    FROM takeovers
    WINDOW timeline AS (PARTITION BY unique_key ORDER BY updated)
)
SELECT from_agency, to_agency,
       count(*) AS handoffs, count(DISTINCT unique_key) AS requests, avg(hours) AS avg_hours_held
FROM handoffs
WHERE from_agency IS NOT NULL
GROUP BY ALL
