-- uses: complaints_daily
SELECT *,
       (row_count NOT BETWEEN min_rows AND coalesce(max_rows, row_count))::BIGINT AS failures,
       if(failures > 0, 'fail', 'pass') AS status
FROM (
    SELECT 'staging', count(*), 1::BIGINT, 500000::BIGINT FROM stage_requests
    UNION ALL SELECT 'complaints_daily', count(*), 1, NULL FROM complaints_daily
) AS counts (model, row_count, min_rows, max_rows)
