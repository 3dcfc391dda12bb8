-- uses: saved_cursor
WITH fed AS (
    SELECT unique_key, max(updated_date) AS feed_updated
    FROM request_feed
    WHERE updated_date > '2025-01-01' AND updated_date <= (FROM saved_cursor)
    GROUP BY ALL
), stored AS (
    SELECT unique_key, max(updated_date) AS stored_updated, count(*) AS copies
    FROM requests
    GROUP BY ALL
)
SELECT unique_key,
       CASE WHEN copies IS NULL THEN 'missing'
            WHEN feed_updated IS NULL THEN 'orphan'
            WHEN stored_updated > feed_updated THEN 'ahead'
            WHEN stored_updated IS DISTINCT FROM feed_updated THEN 'stale'
            WHEN copies > 1 THEN 'duplicated' END AS finding,
       feed_updated, stored_updated, coalesce(copies, 0) AS stored_rows
FROM fed FULL JOIN stored USING (unique_key)
WHERE unique_key IS NOT NULL AND finding IS NOT NULL
