-- Published profile of the data set.
WITH rep AS (SELECT * FROM {{hourly_situation}}),
keys AS (SELECT station_code, report_hour, COUNT(*) AS n FROM rep GROUP BY 1, 2)
SELECT 'rainfall_rows' AS metric, CAST(COUNT(*) AS BIGINT) AS value FROM rainfall_15min
UNION ALL SELECT 'water_level_rows', COUNT(*) FROM water_level_hourly
UNION ALL SELECT 'report_rows', COUNT(*) FROM rep
UNION ALL SELECT 'complete_hours', COUNT(*) FROM rep WHERE is_complete
UNION ALL SELECT 'incomplete_hours', COUNT(*) FROM rep WHERE NOT is_complete
UNION ALL SELECT 'duplicate_report_keys', COUNT(*) FROM keys WHERE n > 1
