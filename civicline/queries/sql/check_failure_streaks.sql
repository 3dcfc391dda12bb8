WITH ordered AS (
    SELECT *,
           count(*) FILTER (status = 'pass') OVER timeline AS passes_so_far,
           lead(detected_at) OVER timeline AS next_at
    FROM (SELECT DISTINCT * FROM check_results)
    WINDOW timeline AS (PARTITION BY model_unique_id, test_name ORDER BY detected_at, result_id)
)
SELECT model_unique_id AS model, test_name,
       first(result_id ORDER BY detected_at, result_id) AS first_result_id,
       min(detected_at) AS started_at,
       max(detected_at) AS last_seen_at,
       count(*) AS results,
       max(failures) AS max_failures,
       last(next_at ORDER BY detected_at, result_id) AS recovered_at
FROM ordered
WHERE status != 'pass'
GROUP BY model_unique_id, test_name, passes_so_far
