-- Distinct readings stamped off their grid.
SELECT DISTINCT 'rainfall_15min' AS fact, rainfall_id AS row_id, station_id, observed_at
FROM rainfall_15min
WHERE observed_at IS NOT NULL
  AND NOT (minute(observed_at) % 15 = 0 AND microsecond(observed_at) = 0)
UNION ALL
SELECT DISTINCT 'water_level_hourly', water_level_id, station_id, observed_at
FROM water_level_hourly
WHERE observed_at IS NOT NULL AND NOT (minute(observed_at) = 0 AND microsecond(observed_at) = 0)
