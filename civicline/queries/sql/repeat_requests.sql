-- uses: stage_requests
WITH located AS (
    SELECT stage_requests.*, bbl FROM stage_requests JOIN requests USING (row_id)
), closures AS (
    SELECT DISTINCT ON (bbl, complaint_type, closed_at) *
    FROM located
    WHERE status = 'CLOSED' AND closed_at > created_at
    ORDER BY row_id DESC
)
SELECT located.row_id, located.unique_key, located.bbl, located.complaint_type,
       closures.row_id AS previous_row_id,
       closures.unique_key AS previous_key,
       date_sub('hour', closures.closed_at::TIMESTAMP, located.created_at::TIMESTAMP)
           AS hours_since_closed
FROM located
ASOF JOIN closures
       ON closures.bbl = located.bbl AND closures.complaint_type = located.complaint_type
      AND located.created_at > closures.closed_at
WHERE located.created_at <= closures.closed_at + INTERVAL 720 HOURS
