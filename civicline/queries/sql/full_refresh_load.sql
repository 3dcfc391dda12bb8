SELECT DISTINCT ON (unique_key) * EXCLUDE (load_id, delivery_id, received_at), load_id
FROM request_feed
WHERE unique_key IS NOT NULL AND updated_date > '2025-01-01'
ORDER BY updated_date DESC, delivery_id DESC
