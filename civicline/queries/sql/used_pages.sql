-- uses: parsed_pages
WITH newest AS (
    FROM parsed_pages
    WHERE records IS NOT NULL
    QUALIFY page_id = max(page_id) OVER (PARTITION BY fetch_id, page_offset)
)
FROM newest AS page
WHERE NOT EXISTS (
    FROM newest AS earlier
    WHERE earlier.fetch_id = page.fetch_id AND earlier.page_offset < page.page_offset
      AND len(earlier.records) = 0
)
