-- uses: typed_ingest
SELECT page_id, NULL::INTEGER AS record_no, NULL::VARCHAR AS field_name,
       if(http_status = 200, 'bad_body', 'http_error') AS reason, NULL::VARCHAR AS raw_value
FROM parsed_pages
WHERE records IS NULL
UNION ALL
SELECT page_id, record_no, 'unique_key', 'null_key', NULL FROM typed_ingest WHERE unique_key IS NULL
UNION ALL
SELECT page_id, record_no, name, 'malformed', text
FROM page_fields
WHERE text IS NOT NULL
  AND (as_number IS NULL AND name IN ('latitude', 'longitude')
       OR as_time IS NULL AND name IN ('created_date', 'closed_date', 'due_date',
                                       'resolution_action_updated_date', 'updated_date'))
