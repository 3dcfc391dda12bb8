-- uses: typed_ingest, resumed_daily_loads
SELECT DISTINCT ON (unique_key)
       * EXCLUDE (row_id, load_id, delivery_id, received_at, page_id, record_no, route_no),
       load_id, ['backup', 'backfill', 'catch_up', 'stream'][route_no] AS route
FROM (
    SELECT *, 1 AS route_no FROM requests
    UNION ALL BY NAME
    SELECT *, 2 AS route_no FROM request_feed
    WHERE updated_date > '2025-03-08' AND updated_date <= '2025-03-15'
    UNION ALL BY NAME
    SELECT request_feed.*, 3 AS route_no
    FROM request_feed JOIN resumed_daily_loads ON received_at::DATE = load_date
    WHERE updated_date > cursor_before
    UNION ALL BY NAME
    SELECT *, 4 AS route_no FROM typed_ingest
)
WHERE unique_key IS NOT NULL
ORDER BY updated_date DESC NULLS LAST, route_no DESC,
         delivery_id DESC, page_id DESC, record_no DESC, row_id DESC
