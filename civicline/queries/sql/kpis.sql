-- uses: last_30_days
SELECT sum(total_requests)::BIGINT AS total_30d,
       sum(open_requests)::BIGINT AS open_30d,
       (2000 * count(*) FILTER (status = 'CLOSED') + count(*)) // nullif(2 * count(*), 0) / 10
           AS avg_close_rate,
       max(complaint_date) AS last_updated
FROM last_30_days
