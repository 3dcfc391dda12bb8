-- uses: unaccepted_values, staged_ranges
WITH keyed (model, row_id, unique_key) AS (
    SELECT unnest(['raw', 'staging']), row_id, unique_key FROM stage_requests
    UNION ALL
    SELECT 'open_requests', row_id, unique_key
    FROM stage_requests
    WHERE status = 'OPEN' AND created_at >= '2025-01-01'
), required (model, row_id, unique_key, column_name, is_null) AS (
    SELECT 'raw', row_id, unique_key,
           unnest(['unique_key', 'created_date', 'updated_date', 'complaint_type']),
           unnest([unique_key IS NULL, created_date IS NULL, updated_date IS NULL,
                   complaint_type IS NULL])
    FROM requests
    UNION ALL
    SELECT 'staging', row_id, unique_key, unnest(['created_at', 'status', 'complaint_type']),
           unnest([created_at IS NULL, status IS NULL, complaint_type IS NULL])
    FROM stage_requests
)
SELECT model, 'not_null_' || column_name AS test_name, row_id, unique_key
FROM required
WHERE is_null
UNION ALL
SELECT model, 'unique_unique_key', row_id, unique_key
FROM keyed
QUALIFY count(*) OVER (PARTITION BY model, unique_key) > 1
UNION ALL
SELECT model, 'accepted_values_' || column_name, row_id, unique_key FROM unaccepted_values
UNION ALL
SELECT 'staging', 'between_' || column_name, row_id, unique_key
FROM staged_ranges
WHERE NOT in_range
