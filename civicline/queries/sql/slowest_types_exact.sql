-- The report on the slowest types as it is when all percentiles are exact.
-- uses: resolution_time_exact
SELECT complaint_type,
       (2 * sum((10 * avg_hours_to_close)::BIGINT) + count(*)) // (2 * count(*)) / 10 AS avg_hours,
       (20 * sum(median_hours_to_close::BIGINT) + count(*)) // (2 * count(*)) / 10 AS median_hours,
       (20 * sum(p90_hours_to_close::BIGINT) + count(*)) // (2 * count(*)) / 10 AS p90_hours,
       sum(resolved_requests)::BIGINT AS total_resolved
FROM resolution_time_exact
WHERE complaint_date >= '2025-04-02'
GROUP BY complaint_type
HAVING total_resolved >= 50
ORDER BY avg_hours DESC, complaint_type NULLS LAST
LIMIT 20
