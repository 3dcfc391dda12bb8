-- uses: scored_days
SELECT * EXCLUDE (stddev_count, is_anomaly), if(z_score > 0, 'spike', 'drop') AS direction
FROM scored_days
WHERE is_anomaly
