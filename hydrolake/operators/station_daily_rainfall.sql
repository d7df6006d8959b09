-- Daily usable rain per station from the hourly rollup.
SELECT station_id, CAST(report_hour AS DATE) AS day,
       CAST(SUM(rainfall_1h_mm) AS DECIMAL(38, 2)) AS rain_mm, COUNT(*) AS rain_hours,
       COUNT(*) FILTER (WHERE reading_count = 4 AND usable_count = 4) AS full_hours,
       MAX(rainfall_1h_mm) AS max_hour_mm
FROM {{hourly_rainfall}}
GROUP BY 1, 2
