-- uses: timeline_versions
WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY unique_key ORDER BY updated_date)
           - row_number() OVER (PARTITION BY unique_key, status, complaint_type, agency, borough
                                ORDER BY updated_date) AS stretch
    FROM timeline_versions
), intervals AS (
    SELECT unique_key, status, complaint_type, agency, borough, stretch,
           min(updated_date) AS valid_from, count(*) AS versions
    FROM numbered
    GROUP BY ALL
)
SELECT unique_key, row_number() OVER timeline AS interval_no,
       status, complaint_type, agency, borough,
       valid_from, lead(valid_from) OVER timeline AS valid_to, valid_to IS NULL AS is_current,
       versions
FROM intervals
WINDOW timeline AS (PARTITION BY unique_key ORDER BY valid_from)
