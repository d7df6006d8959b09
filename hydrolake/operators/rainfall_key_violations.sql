-- Repeated rain ids and repeated (station, slot) pairs.
SELECT 'rainfall_id' AS key_name, rainfall_id, CAST(NULL AS BIGINT) AS station_id,
       CAST(NULL AS TIMESTAMP) AS observed_at, COUNT(*) AS row_count
FROM rainfall_15min GROUP BY rainfall_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'station_slot', NULL, station_id, observed_at, COUNT(*)
FROM rainfall_15min WHERE station_id IS NOT NULL AND observed_at IS NOT NULL
GROUP BY station_id, observed_at HAVING COUNT(*) > 1
