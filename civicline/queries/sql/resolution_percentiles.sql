-- uses: resolved_requests
SELECT CASE grouping(complaint_type, borough) WHEN 0 THEN 'type_borough' WHEN 1 THEN 'type'
            ELSE 'city' END AS scope,
       complaint_type, borough,
       count(*) AS resolved_requests,
       list(hours ORDER BY hours)[(50 * count(*) + 99) // 100]::DOUBLE AS p50_hours,
       list(hours ORDER BY hours)[(90 * count(*) + 99) // 100]::DOUBLE AS p90_hours,
       list(hours ORDER BY hours)[(99 * count(*) + 99) // 100]::DOUBLE AS p99_hours
FROM resolved_requests
GROUP BY ROLLUP (complaint_type, borough)
HAVING count(*) > 0
