-- One row per field of each record on a good page; a record without fields has one row of nulls.
-- uses: parsed_pages
WITH records AS (
    SELECT page_id, load_id, generate_subscripts(records, 1)::INTEGER - 1 AS record_no,
           unnest(records) AS record
    FROM parsed_pages
), fields AS (
    SELECT * EXCLUDE (record),
           unnest(map_entries(record::MAP(VARCHAR, JSON)) || [NULL]) AS field
    FROM records
)
SELECT * EXCLUDE (field), field.key AS name, field.value AS value, field.value ->> '$' AS text,
       CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
            THEN try_cast(text AS TIMESTAMP)::TIMESTAMPTZ END AS as_time,
       CASE WHEN regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            THEN try_cast(text AS DOUBLE) END AS as_number
FROM fields
