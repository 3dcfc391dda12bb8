-- uses: stage_requests
SELECT *, created_at::DATE AS complaint_date,
       (epoch_us(closed_at) - epoch_us(created_at)) // 3_600_000_000 AS hours
FROM stage_requests
WHERE status = 'CLOSED' AND closed_at > created_at AND hours < 8760
