-- Hourly rain with no level stamped at that hour.
SELECT h.* FROM {{hourly_rainfall}} h
WHERE NOT EXISTS (SELECT 1 FROM water_level_hourly w
                  WHERE w.station_id = h.station_id AND w.observed_at = h.report_hour)
