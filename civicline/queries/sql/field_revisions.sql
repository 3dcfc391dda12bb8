WITH texts AS (
    SELECT COLUMNS(* EXCLUDE (delivery_id, load_id, received_at))::VARCHAR
    FROM request_feed
    WHERE unique_key IS NOT NULL
), per_request AS (
    SELECT column_name, unique_key,
           count(DISTINCT value) > 1 AS changed,
           count(DISTINCT value IS NULL) > 1 AS toggled
    FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (unique_key))))
    GROUP BY ALL
)
SELECT column_name,
       count(unique_key) AS requests,
       count(*) FILTER (changed) AS changed_requests,
       count(*) FILTER (toggled) AS set_or_cleared_requests
FROM (DESCRIBE SELECT * EXCLUDE (delivery_id, load_id, received_at, unique_key) FROM request_feed)
LEFT JOIN per_request USING (column_name)
GROUP BY ALL
