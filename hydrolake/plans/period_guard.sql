-- First and last observation of each fact table.
SELECT 'rainfall_15min' AS object_name, MIN(observed_at) AS min_time, MAX(observed_at) AS max_time FROM rainfall_15min
UNION ALL SELECT 'water_level_hourly', MIN(observed_at), MAX(observed_at) FROM water_level_hourly
