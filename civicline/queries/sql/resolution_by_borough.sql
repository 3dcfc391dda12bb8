-- uses: resolution_time_exact
SELECT borough,
       (2 * sum((10 * avg_hours_to_close)::BIGINT) + count(*)) // (2 * count(*)) / 10 AS avg_hours,
       sum(resolved_requests)::BIGINT AS total_resolved
FROM resolution_time_exact
WHERE complaint_date >= '2025-04-02' AND borough != 'UNSPECIFIED'
GROUP BY borough
ORDER BY avg_hours, borough
