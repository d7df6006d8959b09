-- Repeated level ids and repeated (station, hour) pairs.
SELECT 'water_level_id' AS key_name, water_level_id, CAST(NULL AS BIGINT) AS station_id,
       CAST(NULL AS TIMESTAMP) AS observed_at, COUNT(*) AS row_count
FROM water_level_hourly GROUP BY water_level_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'station_hour', NULL, station_id, observed_at, COUNT(*)
FROM water_level_hourly WHERE station_id IS NOT NULL AND observed_at IS NOT NULL
GROUP BY station_id, observed_at HAVING COUNT(*) > 1
