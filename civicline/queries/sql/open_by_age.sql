-- uses: open_requests
SELECT age_bucket, count(*) AS open_count, count(*) FILTER (is_overdue) AS overdue_count, borough
FROM open_requests
GROUP BY age_bucket, borough
ORDER BY min(min(age_hours)) OVER (PARTITION BY age_bucket), borough NULLS LAST
