-- Stations with level readings on a foreign datum.
SELECT s.station_id, s.station_code, s.vertical_datum AS station_datum, COUNT(*) AS mismatch_rows,
       COUNT(DISTINCT w.vertical_datum) AS distinct_datums, MIN(w.observed_at) AS first_observed_at
FROM water_level_hourly w JOIN station s ON w.station_id = s.station_id
WHERE w.vertical_datum IS NOT NULL AND w.vertical_datum <> s.vertical_datum
GROUP BY s.station_id, s.station_code, s.vertical_datum
