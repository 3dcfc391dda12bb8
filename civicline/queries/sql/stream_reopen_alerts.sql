-- uses: cleaned_deliveries
SELECT unique_key, first_closed_at, min(updated_date) AS reopened_at,
       date_sub('hour', first_closed_at::TIMESTAMP, reopened_at::TIMESTAMP) AS hours_closed
FROM cleaned_deliveries
JOIN (
    SELECT unique_key, min(updated_date) AS first_closed_at
    FROM cleaned_deliveries
    WHERE status = 'CLOSED'
    GROUP BY ALL
) USING (unique_key)
WHERE status = 'OPEN' AND updated_date > first_closed_at
GROUP BY unique_key, first_closed_at
