-- uses: schema_drift
SELECT column_name,
       min(fetched_at) AS first_seen_at,
       max(fetched_at) AS last_seen_at,
       count(DISTINCT load_id) AS loads,
       count(*) AS records
FROM schema_drift JOIN feed_pages USING (page_id)
GROUP BY ALL
