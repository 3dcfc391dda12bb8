-- uses: paged_json_scan
WITH calls AS (
    SELECT fetch_id, count(*) AS calls, count(*) - count(records) AS failed_calls
    FROM parsed_pages
    GROUP BY ALL
), keys AS (
    SELECT fetch_id, sum(holders) AS records,
           count(unique_key) FILTER (holders > 1) AS repeated_keys
    FROM (SELECT fetch_id, unique_key, count(*) AS holders FROM paged_json_scan GROUP BY ALL)
    GROUP BY ALL
), steps AS (
    SELECT *, lag(page_offset + page_limit, 1, 0) OVER walk AS expected_offset
    FROM used_pages
    WINDOW walk AS (PARTITION BY fetch_id ORDER BY page_offset)
), chains AS (
    SELECT fetch_id,
           bool_and(page_offset = expected_offset) AND arg_max(len(records), page_offset) = 0
               AS is_complete
    FROM steps
    GROUP BY ALL
)
SELECT fetch_id, calls, failed_calls, coalesce(records, 0)::BIGINT AS records,
       coalesce(repeated_keys, 0) AS repeated_keys, is_complete IS TRUE AS is_complete
FROM calls
LEFT JOIN keys USING (fetch_id)
LEFT JOIN chains USING (fetch_id)
