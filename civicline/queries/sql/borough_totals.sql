-- uses: last_30_days
SELECT borough,
       sum(total_requests)::BIGINT AS total_requests,
       (2000 * count(*) FILTER (status = 'CLOSED') + count(*)) // (2 * count(*)) / 10
           AS avg_close_rate
FROM last_30_days
WHERE borough != 'UNSPECIFIED'
GROUP BY borough
ORDER BY 2 DESC, borough
