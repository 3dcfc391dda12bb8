-- uses: scored_days
SELECT * EXCLUDE (test_name, model) FROM scored_days WHERE test_name = 'dimension_anomalies'
