-- uses: saved_cursor
SELECT DISTINCT * EXCLUDE (load_id, received_at), max(updated_date) OVER () AS next_cursor
FROM request_feed
WHERE updated_date > (FROM saved_cursor)
