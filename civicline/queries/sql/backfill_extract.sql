SELECT DISTINCT * EXCLUDE (load_id, received_at)
FROM request_feed
WHERE updated_date > '2025-03-08' AND updated_date <= '2025-03-15'
