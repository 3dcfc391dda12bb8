WITH flagged AS (
    SELECT DISTINCT *,
           borough NOT IN ('BROOKLYN', 'BRONX', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND',
                           'Unspecified') AS has_bad_borough
    FROM request_feed
)
SELECT load_id,
       count(*) AS deliveries,
       count(*) - count(unique_key) AS null_keys,
       count(*) - count(created_date) AS null_created,
       count(*) - count(updated_date) AS null_updated,
       count(*) - count(complaint_type) AS null_types,
       count(*) FILTER (has_bad_borough) AS bad_boroughs,
       count(*) FILTER (has_bad_borough OR unique_key IS NULL OR created_date IS NULL
                        OR updated_date IS NULL OR complaint_type IS NULL) AS failing_deliveries
FROM flagged
GROUP BY ALL
