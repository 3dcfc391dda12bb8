-- Every page, with its list of JSON objects if it is good and null otherwise.
WITH lists AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN
                  CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END
              END AS items
    FROM feed_pages
)
SELECT * EXCLUDE (items, body),
       if(len([1 FOR item IN items IF json_type(item) = 'OBJECT']) = len(items), items, NULL)
           AS records
FROM lists
