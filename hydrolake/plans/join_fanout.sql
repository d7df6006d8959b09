-- Row counts of the report and of levels joined to rolled-up and to raw rain.
SELECT 'report' AS method, CAST(COUNT(*) AS BIGINT) AS row_count FROM {{hourly_situation}}
UNION ALL
SELECT 'aggregated_first', COUNT(*)
FROM water_level_hourly w
LEFT JOIN {{hourly_rainfall}} h ON h.station_id = w.station_id AND h.report_hour = w.observed_at
UNION ALL
SELECT 'raw_join', COUNT(*)
FROM water_level_hourly w
LEFT JOIN rainfall_15min r ON r.station_id = w.station_id AND date_trunc('hour', r.observed_at) = w.observed_at
