-- uses: check_suite, health_latest, source_freshness
WITH measured (criterion, observed, allowed) AS (
    VALUES ('freshness', (SELECT min(age_seconds) FROM source_freshness)::DOUBLE, 25 * 3600),
           ('volume', (SELECT deviation_pct FROM health_latest), 30),
           ('checks', (SELECT count(*) FROM check_suite WHERE status = 'fail'), 0)
), last_load AS (
    SELECT status FROM load_log WHERE started_at <= '2025-07-01 05:00'
    ORDER BY started_at DESC, load_id DESC LIMIT 1
), conditions AS (
    SELECT criterion, (observed <= allowed) IS TRUE AS passed, observed FROM measured
    UNION ALL SELECT 'last_load', EXISTS (FROM last_load WHERE status = 'completed'), NULL
)
FROM conditions
UNION ALL SELECT 'overall', bool_and(passed), count(*) FILTER (NOT passed) FROM conditions
