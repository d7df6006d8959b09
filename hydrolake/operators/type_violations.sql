-- Values longer than their declared string length.
SELECT 'agency' AS table_name, 'agency_code' AS column_name, CAST(10 AS INTEGER) AS max_length, CAST(COUNT(*) FILTER (WHERE length(agency_code) > 10) AS BIGINT) AS violating_rows FROM agency
UNION ALL
SELECT 'agency' AS table_name, 'agency_name' AS column_name, CAST(200 AS INTEGER) AS max_length, CAST(COUNT(*) FILTER (WHERE length(agency_name) > 200) AS BIGINT) AS violating_rows FROM agency
UNION ALL
SELECT 'basin' AS table_name, 'basin_code' AS column_name, CAST(2 AS INTEGER) AS max_length, CAST(COUNT(*) FILTER (WHERE length(basin_code) > 2) AS BIGINT) AS violating_rows FROM basin
UNION ALL
SELECT 'basin' AS table_name, 'basin_name' AS column_name, CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) FILTER (WHERE length(basin_name) > 100) AS BIGINT) AS violating_rows FROM basin
UNION ALL
SELECT 'province' AS table_name, 'province_code' AS column_name, CAST(2 AS INTEGER) AS max_length, CAST(COUNT(*) FILTER (WHERE length(province_code) > 2) AS BIGINT) AS violating_rows FROM province
UNION ALL
SELECT 'province' AS table_name, 'province_name' AS column_name, CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) FILTER (WHERE length(province_name) > 100) AS BIGINT) AS violating_rows FROM province
UNION ALL
SELECT 'quality_flag' AS table_name, 'quality_code' AS column_name, CAST(1 AS INTEGER) AS max_length, CAST(COUNT(*) FILTER (WHERE length(quality_code) > 1) AS BIGINT) AS violating_rows FROM quality_flag
UNION ALL
SELECT 'quality_flag' AS table_name, 'quality_name' AS column_name, CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) FILTER (WHERE length(quality_name) > 100) AS BIGINT) AS violating_rows FROM quality_flag
UNION ALL
SELECT 'station' AS table_name, 'station_code' AS column_name, CAST(20 AS INTEGER) AS max_length, CAST(COUNT(*) FILTER (WHERE length(station_code) > 20) AS BIGINT) AS violating_rows FROM station
UNION ALL
SELECT 'station' AS table_name, 'station_name' AS column_name, CAST(200 AS INTEGER) AS max_length, CAST(COUNT(*) FILTER (WHERE length(station_name) > 200) AS BIGINT) AS violating_rows FROM station
UNION ALL
SELECT 'station' AS table_name, 'basin_code' AS column_name, CAST(2 AS INTEGER) AS max_length, CAST(COUNT(*) FILTER (WHERE length(basin_code) > 2) AS BIGINT) AS violating_rows FROM station
UNION ALL
SELECT 'station' AS table_name, 'province_code' AS column_name, CAST(2 AS INTEGER) AS max_length, CAST(COUNT(*) FILTER (WHERE length(province_code) > 2) AS BIGINT) AS violating_rows FROM station
UNION ALL
SELECT 'station' AS table_name, 'agency_code' AS column_name, CAST(10 AS INTEGER) AS max_length, CAST(COUNT(*) FILTER (WHERE length(agency_code) > 10) AS BIGINT) AS violating_rows FROM station
UNION ALL
SELECT 'station' AS table_name, 'vertical_datum' AS column_name, CAST(20 AS INTEGER) AS max_length, CAST(COUNT(*) FILTER (WHERE length(vertical_datum) > 20) AS BIGINT) AS violating_rows FROM station
UNION ALL
SELECT 'station_rule' AS table_name, 'rule_version' AS column_name, CAST(40 AS INTEGER) AS max_length, CAST(COUNT(*) FILTER (WHERE length(rule_version) > 40) AS BIGINT) AS violating_rows FROM station_rule
UNION ALL
SELECT 'rainfall_15min' AS table_name, 'quality_code' AS column_name, CAST(1 AS INTEGER) AS max_length, CAST(COUNT(*) FILTER (WHERE length(quality_code) > 1) AS BIGINT) AS violating_rows FROM rainfall_15min
UNION ALL
SELECT 'water_level_hourly' AS table_name, 'vertical_datum' AS column_name, CAST(20 AS INTEGER) AS max_length, CAST(COUNT(*) FILTER (WHERE length(vertical_datum) > 20) AS BIGINT) AS violating_rows FROM water_level_hourly
UNION ALL
SELECT 'water_level_hourly' AS table_name, 'quality_code' AS column_name, CAST(1 AS INTEGER) AS max_length, CAST(COUNT(*) FILTER (WHERE length(quality_code) > 1) AS BIGINT) AS violating_rows FROM water_level_hourly
