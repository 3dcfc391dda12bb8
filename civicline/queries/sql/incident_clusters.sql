-- Lists every link and follows all of them, which only a small table allows.
-- uses: stage_requests
WITH RECURSIVE reports AS (
    SELECT *, epoch_us(created_at) AS moment
    FROM stage_requests
    WHERE created_at IS NOT NULL AND complaint_type IS NOT NULL
      AND latitude BETWEEN 40.4 AND 40.95 AND longitude BETWEEN -74.3 AND -73.7
), links AS (
    SELECT a.row_id, b.row_id AS other_id
    FROM reports AS a
    JOIN reports AS b USING (complaint_type)
    WHERE abs(a.moment - b.moment) <= 120 * 60e6
      AND ((a.latitude - b.latitude) * 111200) ** 2 + ((a.longitude - b.longitude) * 84300) ** 2
          <= 100 ** 2
), reaches AS (
    SELECT row_id, row_id AS origin FROM reports
    UNION
    SELECT other_id, origin FROM reaches JOIN links USING (row_id) WHERE origin < other_id
)
SELECT row_id, unique_key, complaint_type, incident_id,
       count(*) OVER (PARTITION BY incident_id) AS incident_size,
       min(created_at) OVER (PARTITION BY incident_id) AS first_created
FROM reports
JOIN (SELECT row_id, min(origin) AS incident_id FROM reaches GROUP BY ALL) USING (row_id)
