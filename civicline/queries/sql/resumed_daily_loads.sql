-- uses: saved_cursor
WITH deliveries AS (
    SELECT DISTINCT delivery_id, received_at::DATE AS load_date, unique_key, updated_date
    FROM request_feed
    WHERE received_at >= '2025-07-02'
), reached AS (
    SELECT load_date, max(updated_date) FILTER (unique_key IS NOT NULL) AS newest,
           (FROM saved_cursor) AS saved
    FROM deliveries
    GROUP BY load_date
), cursors AS (
    SELECT load_date,
           greatest(max(newest) OVER earlier, saved) AS cursor_before,
           greatest(newest, cursor_before) AS cursor_after
    FROM reached
    WINDOW earlier AS (ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), flagged AS (
    SELECT *, (unique_key IS NOT NULL AND updated_date > cursor_before) IS TRUE AS is_taken
    FROM deliveries JOIN cursors USING (load_date)
), stored (unique_key, since) AS (
    SELECT unique_key, DATE '2025-07-01' FROM requests
    UNION ALL SELECT unique_key, load_date FROM flagged WHERE is_taken
)
SELECT load_date, cursor_before,
       count(*) FILTER (is_taken) AS rows_taken,
       count(*) FILTER (NOT is_taken) AS rows_skipped,
       cursor_after,
       (SELECT count(DISTINCT unique_key) FROM stored WHERE since <= load_date) AS table_rows
FROM flagged
GROUP BY load_date, cursor_before, cursor_after
