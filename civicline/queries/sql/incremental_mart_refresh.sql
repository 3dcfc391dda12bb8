-- uses: saved_cursor
WITH merged AS (
    SELECT DISTINCT ON (unique_key)
           created_date::DATE AS complaint_date,
           upper(trim(complaint_type, ' ')) AS complaint_type,
           upper(trim(borough, ' ')) AS borough,
           upper(trim(agency, ' ')) AS agency,
           trim(open_data_channel_type, ' ') AS channel_type,
           upper(trim(status, ' ')) AS status
    FROM (
        FROM requests
        UNION ALL BY NAME
        FROM request_feed WHERE updated_date > (FROM saved_cursor)
    )
    WHERE unique_key IS NOT NULL
    ORDER BY updated_date DESC NULLS LAST, delivery_id DESC NULLS LAST, row_id DESC
)
SELECT *,
       count(*) AS total_requests,
       count(*) FILTER (status = 'CLOSED') AS closed_requests,
       count(*) FILTER (status = 'OPEN') AS open_requests,
       100 * count(*) FILTER (status = 'CLOSED') / count(*) AS close_rate_pct
FROM merged
WHERE complaint_date >= '2025-01-01'
GROUP BY ALL
