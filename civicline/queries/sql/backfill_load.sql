SELECT DISTINCT ON (unique_key) * EXCLUDE (row_id, load_id, delivery_id, received_at), load_id
FROM (
    FROM requests
    UNION ALL BY NAME
    FROM request_feed WHERE updated_date > '2025-03-08' AND updated_date <= '2025-03-15'
)
WHERE unique_key IS NOT NULL
ORDER BY updated_date DESC NULLS LAST, delivery_id DESC NULLS LAST, row_id DESC
