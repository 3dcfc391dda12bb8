-- Rebuilds the table of every past run, and monitors it under each setting.
WITH settings (setting, warn_hours, error_hours, days_back, sensitivity) AS (
    VALUES ('short', 1.5, 3, 10, 2.5), ('default', 25, 48, 14, 3), ('long', 48, 96, 28, 4)
), runs AS (
    SELECT received_at::DATE AS run_date, max(received_at) AS as_of FROM request_feed GROUP BY ALL
), versions AS MATERIALIZED (
    SELECT unique_key, delivery_id, received_at, updated_date, created_date::DATE AS day,
           upper(trim(complaint_type, ' ')) AS kind
    FROM request_feed
    WHERE unique_key IS NOT NULL
), known AS MATERIALIZED (
    SELECT run_date, day, kind, count(*) AS requests, max(updated_date) AS newest
    FROM (
        FROM runs JOIN versions ON received_at <= as_of
        QUALIFY row_number() OVER (PARTITION BY run_date, unique_key
                                   ORDER BY updated_date DESC NULLS LAST, delivery_id DESC) = 1
    )
    GROUP BY ALL
), watched AS (
    SELECT run_date, setting, days_back, sensitivity, run_date - day AS days_ago, requests,
           unnest(['all', 'type ' || coalesce('=' || kind, 'none')]) AS series
    FROM known JOIN settings ON run_date - day BETWEEN 1 AND days_back
), counts AS (
    SELECT run_date, setting, sensitivity, series, days_ago, sum(requests) AS n
    FROM (
        FROM watched
        UNION ALL
        SELECT * REPLACE (unnest(range(1, days_back + 1)) AS days_ago)
        FROM (SELECT DISTINCT * REPLACE (0 AS days_ago, 0 AS requests) FROM watched)
    )
    GROUP BY ALL
), flagged AS (
    SELECT run_date, setting, series
    FROM counts
    WINDOW so_far AS (PARTITION BY run_date, setting, series ORDER BY days_ago DESC)
    QUALIFY round(abs(n - avg(n) OVER so_far) / nullif(stddev_samp(n) OVER so_far, 0), 12)
            > sensitivity
), ages AS (
    SELECT run_date, as_of,
           date_sub('second', max(newest)::TIMESTAMP, as_of::TIMESTAMP) AS age_seconds
    FROM runs LEFT JOIN known USING (run_date)
    GROUP BY run_date, as_of
)
SELECT run_date, setting, as_of, age_seconds,
       CASE WHEN age_seconds <= warn_hours * 3600 THEN 'pass'
            WHEN age_seconds <= error_hours * 3600 THEN 'warn'
            ELSE 'error' END AS freshness,
       count(*) FILTER (series = 'all') AS volume_alerts,
       count(*) FILTER (series != 'all') AS type_alerts
FROM (FROM ages, settings) LEFT JOIN flagged USING (run_date, setting)
GROUP BY ALL
