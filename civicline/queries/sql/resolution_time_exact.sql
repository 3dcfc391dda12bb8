-- (20 a + b) // (2 b) / 10 is a / b to one place, with halves going up.
-- uses: resolved_requests
SELECT complaint_type, borough, agency, complaint_date,
       count(*) AS resolved_requests,
       (20 * sum(hours) + count(*)) // (2 * count(*)) / 10 AS avg_hours_to_close,
       list(hours ORDER BY hours)[(count(*) + 1) // 2]::DOUBLE AS median_hours_to_close,
       list(hours ORDER BY hours)[(9 * count(*) + 9) // 10]::DOUBLE AS p90_hours_to_close,
       min(hours) AS min_hours_to_close,
       max(hours) AS max_hours_to_close
FROM resolved_requests
GROUP BY ALL
