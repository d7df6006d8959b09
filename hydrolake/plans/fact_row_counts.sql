-- Row counts of both fact tables and of the certified report.
SELECT 'rainfall_15min' AS object_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM rainfall_15min
UNION ALL SELECT 'water_level_hourly', COUNT(*) FROM water_level_hourly
UNION ALL SELECT 'hourly_situation', COUNT(*) FROM {{hourly_situation}}
