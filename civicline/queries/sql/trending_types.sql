-- uses: stage_requests
WITH weeks AS (
    SELECT borough, complaint_type,
           count(*) FILTER (created_at::DATE BETWEEN '2025-06-24' AND '2025-06-30') AS this_week,
           count(*) FILTER (created_at::DATE BETWEEN '2025-06-17' AND '2025-06-23') AS last_week,
           this_week - last_week AS increase
    FROM stage_requests
    WHERE borough != 'UNSPECIFIED'
    GROUP BY borough, complaint_type
)
SELECT borough,
       row_number() OVER (PARTITION BY borough ORDER BY increase DESC, complaint_type NULLS LAST)
           ::INTEGER AS type_rank,
       * EXCLUDE (borough),
       100 * increase / nullif(last_week, 0) AS growth_pct
FROM weeks
WHERE increase > 0
QUALIFY type_rank <= 5
