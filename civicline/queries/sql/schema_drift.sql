-- uses: page_fields
WITH RECURSIVE flattened AS (
    SELECT page_id, record_no, name, value
    FROM page_fields
    WHERE name NOT IN (
        SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (row_id, load_id) FROM requests)
    )
    UNION ALL
    SELECT page_id, record_no, name || '__' || member.key, member.value
    FROM (
        SELECT *, unnest(map_entries(try_cast(value AS MAP(VARCHAR, JSON)))) AS member
        FROM flattened
        WHERE json_type(value) = 'OBJECT'
    )
)
SELECT page_id, record_no, name AS column_name, value ->> '$' AS value_text
FROM flattened
WHERE json_type(value) NOT IN ('OBJECT', 'NULL')
