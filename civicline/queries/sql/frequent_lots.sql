SELECT bbl, count(*) AS estimated_rows, (SELECT count(bbl) FROM request_feed) AS total_rows
FROM request_feed
WHERE bbl IS NOT NULL
GROUP BY bbl
HAVING 1000 * estimated_rows >= total_rows
