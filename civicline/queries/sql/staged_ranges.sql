-- Whether each range-checked value of the cleaned view is within its bounds.
-- uses: stage_requests
SELECT row_id, unique_key,
       unnest(['created_at', 'latitude', 'longitude']) AS column_name,
       unnest([created_at BETWEEN '2025-01-01' AND '2025-07-01 05:00',
               latitude BETWEEN 40.4 AND 40.95,
               longitude BETWEEN -74.3 AND -73.7]) AS in_range
FROM stage_requests
