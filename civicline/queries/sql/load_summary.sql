-- uses: ingest_rejects
WITH offsets AS (
    SELECT load_id, count(*) AS pages, count(records) AS good_pages
    FROM parsed_pages
    GROUP BY load_id, fetch_id, page_offset
), loads AS (
    SELECT load_id, sum(pages)::BIGINT AS pages, sum(pages - good_pages)::BIGINT AS failed_pages,
           if(min(good_pages) = 0, 'failed', 'completed') AS status
    FROM offsets
    GROUP BY ALL
), malformed AS (
    SELECT DISTINCT page_id, record_no, reason FROM ingest_rejects WHERE reason = 'malformed'
)
SELECT load_id, pages, failed_pages,
       count(record_no) AS records,
       count(DISTINCT unique_key) AS distinct_keys,
       count(record_no) FILTER (unique_key IS NULL) AS null_key_records,
       count(reason) AS malformed_records,
       min(updated_date) AS min_updated_date,
       max(updated_date) AS max_updated_date,
       loads.status
FROM loads
LEFT JOIN typed_ingest USING (load_id)
LEFT JOIN malformed USING (page_id, record_no)
GROUP BY ALL
