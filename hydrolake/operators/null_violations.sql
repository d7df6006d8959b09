-- Null counts in the columns the strict schema requires.
SELECT 'agency' AS table_name, 'agency_code' AS column_name, CAST(COUNT(*) FILTER (WHERE agency_code IS NULL) AS BIGINT) AS null_rows FROM agency
UNION ALL
SELECT 'agency' AS table_name, 'agency_name' AS column_name, CAST(COUNT(*) FILTER (WHERE agency_name IS NULL) AS BIGINT) AS null_rows FROM agency
UNION ALL
SELECT 'basin' AS table_name, 'basin_code' AS column_name, CAST(COUNT(*) FILTER (WHERE basin_code IS NULL) AS BIGINT) AS null_rows FROM basin
UNION ALL
SELECT 'basin' AS table_name, 'basin_name' AS column_name, CAST(COUNT(*) FILTER (WHERE basin_name IS NULL) AS BIGINT) AS null_rows FROM basin
UNION ALL
SELECT 'province' AS table_name, 'province_code' AS column_name, CAST(COUNT(*) FILTER (WHERE province_code IS NULL) AS BIGINT) AS null_rows FROM province
UNION ALL
SELECT 'province' AS table_name, 'province_name' AS column_name, CAST(COUNT(*) FILTER (WHERE province_name IS NULL) AS BIGINT) AS null_rows FROM province
UNION ALL
SELECT 'quality_flag' AS table_name, 'quality_code' AS column_name, CAST(COUNT(*) FILTER (WHERE quality_code IS NULL) AS BIGINT) AS null_rows FROM quality_flag
UNION ALL
SELECT 'quality_flag' AS table_name, 'quality_name' AS column_name, CAST(COUNT(*) FILTER (WHERE quality_name IS NULL) AS BIGINT) AS null_rows FROM quality_flag
UNION ALL
SELECT 'quality_flag' AS table_name, 'usable_for_report' AS column_name, CAST(COUNT(*) FILTER (WHERE usable_for_report IS NULL) AS BIGINT) AS null_rows FROM quality_flag
UNION ALL
SELECT 'station' AS table_name, 'station_id' AS column_name, CAST(COUNT(*) FILTER (WHERE station_id IS NULL) AS BIGINT) AS null_rows FROM station
UNION ALL
SELECT 'station' AS table_name, 'station_code' AS column_name, CAST(COUNT(*) FILTER (WHERE station_code IS NULL) AS BIGINT) AS null_rows FROM station
UNION ALL
SELECT 'station' AS table_name, 'station_name' AS column_name, CAST(COUNT(*) FILTER (WHERE station_name IS NULL) AS BIGINT) AS null_rows FROM station
UNION ALL
SELECT 'station' AS table_name, 'basin_code' AS column_name, CAST(COUNT(*) FILTER (WHERE basin_code IS NULL) AS BIGINT) AS null_rows FROM station
UNION ALL
SELECT 'station' AS table_name, 'province_code' AS column_name, CAST(COUNT(*) FILTER (WHERE province_code IS NULL) AS BIGINT) AS null_rows FROM station
UNION ALL
SELECT 'station' AS table_name, 'agency_code' AS column_name, CAST(COUNT(*) FILTER (WHERE agency_code IS NULL) AS BIGINT) AS null_rows FROM station
UNION ALL
SELECT 'station' AS table_name, 'latitude' AS column_name, CAST(COUNT(*) FILTER (WHERE latitude IS NULL) AS BIGINT) AS null_rows FROM station
UNION ALL
SELECT 'station' AS table_name, 'longitude' AS column_name, CAST(COUNT(*) FILTER (WHERE longitude IS NULL) AS BIGINT) AS null_rows FROM station
UNION ALL
SELECT 'station' AS table_name, 'vertical_datum' AS column_name, CAST(COUNT(*) FILTER (WHERE vertical_datum IS NULL) AS BIGINT) AS null_rows FROM station
UNION ALL
SELECT 'station_rule' AS table_name, 'station_id' AS column_name, CAST(COUNT(*) FILTER (WHERE station_id IS NULL) AS BIGINT) AS null_rows FROM station_rule
UNION ALL
SELECT 'station_rule' AS table_name, 'effective_from' AS column_name, CAST(COUNT(*) FILTER (WHERE effective_from IS NULL) AS BIGINT) AS null_rows FROM station_rule
UNION ALL
SELECT 'station_rule' AS table_name, 'riverbed_level_m_msl' AS column_name, CAST(COUNT(*) FILTER (WHERE riverbed_level_m_msl IS NULL) AS BIGINT) AS null_rows FROM station_rule
UNION ALL
SELECT 'station_rule' AS table_name, 'bank_level_m_msl' AS column_name, CAST(COUNT(*) FILTER (WHERE bank_level_m_msl IS NULL) AS BIGINT) AS null_rows FROM station_rule
UNION ALL
SELECT 'station_rule' AS table_name, 'rule_version' AS column_name, CAST(COUNT(*) FILTER (WHERE rule_version IS NULL) AS BIGINT) AS null_rows FROM station_rule
UNION ALL
SELECT 'rainfall_15min' AS table_name, 'rainfall_id' AS column_name, CAST(COUNT(*) FILTER (WHERE rainfall_id IS NULL) AS BIGINT) AS null_rows FROM rainfall_15min
UNION ALL
SELECT 'rainfall_15min' AS table_name, 'station_id' AS column_name, CAST(COUNT(*) FILTER (WHERE station_id IS NULL) AS BIGINT) AS null_rows FROM rainfall_15min
UNION ALL
SELECT 'rainfall_15min' AS table_name, 'observed_at' AS column_name, CAST(COUNT(*) FILTER (WHERE observed_at IS NULL) AS BIGINT) AS null_rows FROM rainfall_15min
UNION ALL
SELECT 'rainfall_15min' AS table_name, 'quality_code' AS column_name, CAST(COUNT(*) FILTER (WHERE quality_code IS NULL) AS BIGINT) AS null_rows FROM rainfall_15min
UNION ALL
SELECT 'rainfall_15min' AS table_name, 'received_at' AS column_name, CAST(COUNT(*) FILTER (WHERE received_at IS NULL) AS BIGINT) AS null_rows FROM rainfall_15min
UNION ALL
SELECT 'water_level_hourly' AS table_name, 'water_level_id' AS column_name, CAST(COUNT(*) FILTER (WHERE water_level_id IS NULL) AS BIGINT) AS null_rows FROM water_level_hourly
UNION ALL
SELECT 'water_level_hourly' AS table_name, 'station_id' AS column_name, CAST(COUNT(*) FILTER (WHERE station_id IS NULL) AS BIGINT) AS null_rows FROM water_level_hourly
UNION ALL
SELECT 'water_level_hourly' AS table_name, 'observed_at' AS column_name, CAST(COUNT(*) FILTER (WHERE observed_at IS NULL) AS BIGINT) AS null_rows FROM water_level_hourly
UNION ALL
SELECT 'water_level_hourly' AS table_name, 'vertical_datum' AS column_name, CAST(COUNT(*) FILTER (WHERE vertical_datum IS NULL) AS BIGINT) AS null_rows FROM water_level_hourly
UNION ALL
SELECT 'water_level_hourly' AS table_name, 'quality_code' AS column_name, CAST(COUNT(*) FILTER (WHERE quality_code IS NULL) AS BIGINT) AS null_rows FROM water_level_hourly
UNION ALL
SELECT 'water_level_hourly' AS table_name, 'received_at' AS column_name, CAST(COUNT(*) FILTER (WHERE received_at IS NULL) AS BIGINT) AS null_rows FROM water_level_hourly
