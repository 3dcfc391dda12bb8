-- uses: open_requests, daily_health
WITH repeated (model, holders) AS (
    SELECT 'raw', count(*) FROM requests GROUP BY unique_key HAVING count(unique_key) > 1
    UNION ALL
    SELECT 'staging', count(*) FROM stage_requests GROUP BY unique_key HAVING count(*) > 1
    UNION ALL
    SELECT 'open_requests', count(*) FROM open_requests GROUP BY unique_key HAVING count(*) > 1
    UNION ALL
    SELECT 'daily_health', count(*) FROM daily_health GROUP BY complaint_date HAVING count(*) > 1
)
SELECT model, column_name,
       count(holders) AS failures,
       coalesce(sum(holders), 0)::BIGINT AS failing_rows,
       if(failures > 0, 'fail', 'pass') AS status
FROM (VALUES ('raw', 'unique_key'), ('staging', 'unique_key'), ('open_requests', 'unique_key'),
             ('daily_health', 'complaint_date')) AS checks (model, column_name)
LEFT JOIN repeated USING (model)
GROUP BY model, column_name
