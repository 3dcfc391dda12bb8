-- uses: typed_ingest, saved_cursor
SELECT DISTINCT ON (unique_key) * EXCLUDE (row_id, load_id, page_id, record_no), load_id
FROM (FROM requests UNION ALL BY NAME FROM typed_ingest WHERE updated_date > (FROM saved_cursor))
WHERE unique_key IS NOT NULL
ORDER BY updated_date DESC NULLS LAST, page_id DESC NULLS LAST, record_no DESC, row_id DESC
