-- uses: scored_days
SELECT * EXCLUDE (test_name, complaint_type) FROM scored_days WHERE test_name = 'volume_anomalies'
