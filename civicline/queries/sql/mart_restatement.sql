-- uses: current_versions
WITH published AS (
    SELECT DISTINCT ON (unique_key) unique_key, created_date::DATE AS complaint_date, status
    FROM cleaned_deliveries
    WHERE unique_key IS NOT NULL AND received_at < '2025-06-01'
    ORDER BY updated_date DESC NULLS LAST, delivery_id DESC
), latest AS (
    SELECT unique_key, created_date::DATE AS complaint_date, status FROM current_versions
)
SELECT complaint_date,
       count(published.unique_key) AS total_then,
       count(latest.unique_key) AS total_now,
       count(*) FILTER (published.status = 'CLOSED') AS closed_then,
       count(*) FILTER (latest.status = 'CLOSED') AS closed_now,
       count(*) FILTER (published.unique_key IS NULL) AS keys_added,
       count(*) FILTER (latest.unique_key IS NULL) AS keys_removed
FROM published FULL JOIN latest USING (unique_key, complaint_date)
WHERE complaint_date BETWEEN '2025-01-01' AND '2025-05-31'
GROUP BY ALL
