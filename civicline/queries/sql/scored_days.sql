-- The last 14 complete days of every monitored series, with their z-scores.
-- uses: complaints_daily
WITH monitored (test_name, model, complaint_type, day) AS (
    SELECT 'volume_anomalies', 'staging', NULL, created_at::DATE FROM stage_requests
    UNION ALL
    SELECT 'volume_anomalies', 'complaints_daily', NULL, complaint_date FROM complaints_daily
    UNION ALL
    SELECT 'dimension_anomalies', 'staging', complaint_type, created_at::DATE FROM stage_requests
), series AS (
    SELECT * EXCLUDE (day) FROM monitored WHERE day BETWEEN '2025-06-17' AND '2025-06-30'
    UNION
    SELECT 'volume_anomalies', unnest(['staging', 'complaints_daily']), NULL
), counts AS (
    SELECT spine.*, count(monitored.day) AS row_count
    FROM (SELECT *, DATE '2025-06-17' + unnest(range(14))::INTEGER AS bucket_date FROM series) spine
    LEFT JOIN monitored
           ON monitored.test_name = spine.test_name AND monitored.model = spine.model
          AND monitored.complaint_type IS NOT DISTINCT FROM spine.complaint_type
          AND monitored.day = spine.bucket_date
    GROUP BY ALL
)
SELECT *,
       avg(row_count) OVER so_far AS mean_count,
       stddev_samp(row_count) OVER so_far AS stddev_count,
       coalesce((row_count - mean_count) / nullif(stddev_count, 0), 0) AS z_score,
       round(abs(z_score), 12) > 3 AS is_anomaly
FROM counts
WINDOW so_far AS (PARTITION BY test_name, model, complaint_type ORDER BY bucket_date)
