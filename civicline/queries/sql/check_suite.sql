-- uses: check_not_null, check_unique, check_accepted_values, check_between, check_row_count
-- uses: anomaly_monitor
SELECT *, TIMESTAMPTZ '2025-07-01 05:00:00+00' AS detected_at
FROM (
    SELECT model, 'not_null_' || column_name, status, failures FROM check_not_null
    UNION ALL SELECT model, 'unique_' || column_name, status, failures FROM check_unique
    UNION ALL SELECT model, 'between_' || column_name, status, failures FROM check_between
    UNION ALL SELECT model, 'row_count', status, failures FROM check_row_count
    UNION ALL
    SELECT model, 'accepted_values_' || column_name, status, failures FROM check_accepted_values
    UNION ALL
    SELECT model, test_name, if(count(bucket_date) > 0, 'warn', 'pass'), count(bucket_date)
    FROM (VALUES ('staging', 'volume_anomalies'), ('complaints_daily', 'volume_anomalies'),
                 ('staging', 'dimension_anomalies')) AS monitors (model, test_name)
    LEFT JOIN anomaly_monitor USING (model, test_name)
    GROUP BY model, test_name
) AS results (model_unique_id, test_name, status, failures)
