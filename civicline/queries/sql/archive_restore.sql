SELECT DISTINCT ON (unique_key) * EXCLUDE (load_id, delivery_id, received_at), load_id
FROM request_feed
WHERE unique_key IS NOT NULL AND received_at::DATE BETWEEN '2025-04-10' AND '2025-06-15'
ORDER BY updated_date DESC NULLS LAST, delivery_id DESC
