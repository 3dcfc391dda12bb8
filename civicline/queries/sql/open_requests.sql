-- uses: stage_requests
SELECT unique_key, complaint_type, borough, agency, zip_code, address, latitude, longitude,
       created_at, due_at, updated_at, channel_type, resolution_description,
       date_sub('hour', created_at::TIMESTAMP, TIMESTAMP '2025-07-01 05:00') AS age_hours,
       ['< 1 day', '1–3 days', '3–7 days', '1–4 weeks', '1–3 months', '3+ months'][
           1 + len([days FOR days IN [1, 3, 7, 30, 90] IF age_hours >= 24 * days])
       ] AS age_bucket,
       (due_at < '2025-07-01 05:00:00+00') IS TRUE AS is_overdue
FROM stage_requests
WHERE status = 'OPEN' AND created_at >= '2025-01-01'
