SELECT DISTINCT * EXCLUDE (delivery_id, load_id, received_at)
FROM request_feed
WHERE unique_key IS NOT NULL
