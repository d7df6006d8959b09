-- Rain slots delivered more than once with differing values or codes.
SELECT station_id, observed_at, COUNT(DISTINCT rainfall_id) AS versions,
       MIN(rainfall_mm) AS min_mm, MAX(rainfall_mm) AS max_mm,
       arg_max(rainfall_id, (received_at IS NOT NULL, received_at, rainfall_id)) AS latest_rainfall_id
FROM rainfall_15min
WHERE station_id IS NOT NULL AND observed_at IS NOT NULL
GROUP BY station_id, observed_at
HAVING COUNT(DISTINCT rainfall_mm) + MAX(CASE WHEN rainfall_mm IS NULL THEN 1 ELSE 0 END) >= 2
    OR COUNT(DISTINCT quality_code) + MAX(CASE WHEN quality_code IS NULL THEN 1 ELSE 0 END) >= 2
