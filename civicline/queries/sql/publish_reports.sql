-- uses: daily_totals, top_complaints, borough_totals, kpis
-- uses: slowest_types_exact, resolution_by_borough, weekly_trend, open_by_age, channel_mix
-- uses: health_30d, health_latest, anomaly_days, recent_check_results
FROM (
    VALUES
        ('daily_totals', 'overview', (SELECT count(*) FROM daily_totals)),
        ('top_complaints', 'overview', (SELECT count(*) FROM top_complaints)),
        ('borough_totals', 'overview', (SELECT count(*) FROM borough_totals)),
        ('kpis', 'overview', (SELECT count(*) FROM kpis)),
        ('resolution_by_type', 'insights', (SELECT count(*) FROM slowest_types_exact)),
        ('resolution_by_borough', 'insights', (SELECT count(*) FROM resolution_by_borough)),
        ('weekly_trend', 'insights', (SELECT count(*) FROM weekly_trend)),
        ('open_by_age', 'insights', (SELECT count(*) FROM open_by_age)),
        ('channel_mix', 'insights', (SELECT count(*) FROM channel_mix)),
        ('health_30d', 'health', (SELECT count(*) FROM health_30d)),
        ('health_latest', 'health', (SELECT count(*) FROM health_latest)),
        ('anomaly_days', 'health', (SELECT count(*) FROM anomaly_days)),
        ('recent_check_results', 'health', (SELECT count(*) FROM recent_check_results))
) AS published (report, page, row_count)
