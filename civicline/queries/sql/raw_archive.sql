SELECT DISTINCT delivery_id, received_at::DATE AS load_date, * EXCLUDE (delivery_id, received_at)
FROM request_feed
WHERE received_at >= '2025-04-10'
