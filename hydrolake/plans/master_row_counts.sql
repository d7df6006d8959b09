-- Row counts of the six dimension tables.
SELECT 'agency' AS object_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM agency
UNION ALL SELECT 'basin', COUNT(*) FROM basin
UNION ALL SELECT 'province', COUNT(*) FROM province
UNION ALL SELECT 'quality_flag', COUNT(*) FROM quality_flag
UNION ALL SELECT 'station', COUNT(*) FROM station
UNION ALL SELECT 'station_rule', COUNT(*) FROM station_rule
