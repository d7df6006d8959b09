-- Arrival delays per fact and station.
WITH d AS (
    SELECT 'rainfall_15min' AS fact, station_id, date_diff('microsecond', observed_at, received_at) / 1e6 AS delay
    FROM rainfall_15min WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND received_at IS NOT NULL
    UNION ALL
    SELECT 'water_level_hourly', station_id, date_diff('microsecond', observed_at, received_at) / 1e6
    FROM water_level_hourly WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND received_at IS NOT NULL
)
SELECT fact, station_id, COUNT(*) AS readings, AVG(delay) AS mean_delay_s, MAX(delay) AS max_delay_s,
       COUNT(*) FILTER (WHERE delay > 3600) AS late_rows, COUNT(*) FILTER (WHERE delay < 0) AS early_rows
FROM d GROUP BY fact, station_id
