-- uses: open_requests
WITH boroughs AS (SELECT unnest(['BROOKLYN', 'BRONX', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND']))
SELECT 'raw' AS model, 'borough' AS column_name, borough AS value, row_id, unique_key
FROM requests
WHERE borough NOT IN (FROM boroughs) AND borough != 'Unspecified'
UNION ALL
SELECT 'staging', 'borough', borough, row_id, unique_key
FROM stage_requests
WHERE borough NOT IN (FROM boroughs) AND borough != 'UNSPECIFIED'
UNION ALL
SELECT 'staging', 'status', status, row_id, unique_key
FROM stage_requests
WHERE status NOT IN ('OPEN', 'CLOSED', 'PENDING', 'IN_PROGRESS', 'ASSIGNED')
UNION ALL
SELECT 'open_requests', 'age_bucket', age_bucket, NULL, unique_key
FROM open_requests
WHERE age_bucket NOT IN ('< 1 day', '1–3 days', '3–7 days', '1–4 weeks', '1–3 months', '3+ months')
