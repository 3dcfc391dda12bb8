WITH deliveries AS (
    SELECT DISTINCT delivery_id, unique_key, updated_date, received_at::DATE AS load_date,
           load_date = min(received_at::DATE) OVER (PARTITION BY unique_key, updated_date) AS is_new
    FROM request_feed
    WHERE unique_key IS NOT NULL AND updated_date IS NOT NULL
), cursors AS (
    SELECT load_date, greatest(max(max(updated_date)) OVER earlier, '2025-01-01') AS cursor_before
    FROM deliveries
    GROUP BY load_date
    WINDOW earlier AS (ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), flagged AS (
    SELECT *, updated_date <= cursor_before AS is_late
    FROM deliveries JOIN cursors USING (load_date)
)
SELECT load_date, cursor_before,
       count(*) AS deliveries,
       count(*) FILTER (is_late) AS late_deliveries,
       count(DISTINCT (unique_key, updated_date)) FILTER (is_late AND is_new) AS missed_versions,
       count(DISTINCT (unique_key, updated_date))
           FILTER (is_late AND is_new AND updated_date > cursor_before - INTERVAL 24 HOURS)
           AS recoverable_versions
FROM flagged
GROUP BY ALL
