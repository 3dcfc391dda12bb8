-- Every cell takes over the least name among its neighbours until nothing changes.
-- uses: stage_requests
WITH RECURSIVE dense AS (
    SELECT floor(latitude * 200)::BIGINT AS cell_y, floor(longitude * 200)::BIGINT AS cell_x,
           count(*) AS requests
    FROM stage_requests
    WHERE created_at >= '2025-01-01'
      AND latitude BETWEEN 40.4 AND 40.95 AND longitude BETWEEN -74.3 AND -73.7
    GROUP BY cell_y, cell_x
    QUALIFY count(*) > avg(count(*)) OVER ()
), reaches AS (
    SELECT cell_y, cell_x, [cell_y, cell_x] AS origin FROM dense
    UNION
    SELECT dense.cell_y, dense.cell_x, origin
    FROM reaches
    JOIN dense ON dense.cell_y BETWEEN reaches.cell_y - 1 AND reaches.cell_y + 1
              AND dense.cell_x BETWEEN reaches.cell_x - 1 AND reaches.cell_x + 1
    WHERE origin < [dense.cell_y, dense.cell_x]
)
SELECT cell_y, cell_x, requests, region[1] AS region_y, region[2] AS region_x,
       count(*) OVER (PARTITION BY region) AS region_cells,
       sum(requests) OVER (PARTITION BY region)::BIGINT AS region_requests
FROM dense
JOIN (SELECT cell_y, cell_x, min(origin) AS region FROM reaches GROUP BY ALL) USING (cell_y, cell_x)
