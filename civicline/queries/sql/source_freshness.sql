SELECT as_of, max_updated_at,
       date_sub('second', max_updated_at::TIMESTAMP, as_of::TIMESTAMP) AS age_seconds,
       CASE WHEN age_seconds <= 25 * 3600 THEN 'pass'
            WHEN age_seconds <= 48 * 3600 THEN 'warn'
            ELSE 'error' END AS status
FROM (
    SELECT unnest(['2025-07-01 05:00', '2025-07-02 05:00', '2025-07-02 17:00', '2025-07-03 05:00'])
               ::TIMESTAMPTZ AS as_of,
           max(updated_date) AS max_updated_at
    FROM requests
)
