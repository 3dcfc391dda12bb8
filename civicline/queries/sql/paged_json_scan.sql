-- uses: used_pages
SELECT fetch_id, page_offset, generate_subscripts(records, 1)::INTEGER - 1 AS record_no, page_id,
       unnest(records) ->> 'unique_key' AS unique_key,
       unnest(records) ->> 'updated_date' AS updated_date
FROM used_pages
