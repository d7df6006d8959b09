-- Distinct readings that arrived more than a day after observation.
SELECT DISTINCT 'rainfall_15min' AS fact, rainfall_id AS row_id, station_id, observed_at, received_at,
       date_diff('microsecond', observed_at, received_at) / 1e6 AS delay_s
FROM rainfall_15min
WHERE observed_at IS NOT NULL AND received_at IS NOT NULL
  AND date_diff('microsecond', observed_at, received_at) > CAST(86400000000 AS BIGINT)
UNION ALL
SELECT DISTINCT 'water_level_hourly', water_level_id, station_id, observed_at, received_at,
       date_diff('microsecond', observed_at, received_at) / 1e6
FROM water_level_hourly
WHERE observed_at IS NOT NULL AND received_at IS NOT NULL
  AND date_diff('microsecond', observed_at, received_at) > CAST(86400000000 AS BIGINT)
