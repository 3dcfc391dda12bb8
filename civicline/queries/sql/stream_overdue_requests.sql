-- uses: current_versions
SELECT unique_key, complaint_type, agency, borough,
       created_date AS created_at, due_date AS due_at, updated_date AS updated_at,
       date_sub('hour', due_date::TIMESTAMP, TIMESTAMP '2025-07-08 05:00') AS hours_overdue
FROM current_versions
WHERE status = 'OPEN' AND created_date >= '2025-01-01' AND due_date < '2025-07-08 05:00'
