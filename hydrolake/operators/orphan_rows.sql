-- Child rows whose non-null foreign key has no parent.
SELECT 'station.basin_code' AS relationship, CAST(COUNT(*) AS BIGINT) AS orphan_rows FROM station c
WHERE c.basin_code IS NOT NULL AND c.basin_code NOT IN (SELECT basin_code FROM basin)
UNION ALL SELECT 'station.province_code', COUNT(*) FROM station c
WHERE c.province_code IS NOT NULL AND c.province_code NOT IN (SELECT province_code FROM province)
UNION ALL SELECT 'station.agency_code', COUNT(*) FROM station c
WHERE c.agency_code IS NOT NULL AND c.agency_code NOT IN (SELECT agency_code FROM agency)
UNION ALL SELECT 'station_rule.station_id', COUNT(*) FROM station_rule c
WHERE c.station_id IS NOT NULL AND c.station_id NOT IN (SELECT station_id FROM station)
UNION ALL SELECT 'rainfall_15min.station_id', COUNT(*) FROM rainfall_15min c
WHERE c.station_id IS NOT NULL AND c.station_id NOT IN (SELECT station_id FROM station)
UNION ALL SELECT 'rainfall_15min.quality_code', COUNT(*) FROM rainfall_15min c
WHERE c.quality_code IS NOT NULL AND c.quality_code NOT IN (SELECT quality_code FROM quality_flag)
UNION ALL SELECT 'water_level_hourly.station_id', COUNT(*) FROM water_level_hourly c
WHERE c.station_id IS NOT NULL AND c.station_id NOT IN (SELECT station_id FROM station)
UNION ALL SELECT 'water_level_hourly.quality_code', COUNT(*) FROM water_level_hourly c
WHERE c.quality_code IS NOT NULL AND c.quality_code NOT IN (SELECT quality_code FROM quality_flag)
