-- Each slot counts once, by its latest version.
-- Runs of consecutive alert hours per station (trailing 3 h >= 30 mm or 24 h >= 60 mm).
WITH rainfall_15min AS {{latest_rainfall}},
a AS (
    SELECT *, epoch_us(report_hour) // 3600000000 AS h
    FROM {{rolling_rainfall_accumulation}}
    WHERE rain_3h_mm >= 30 OR rain_24h_mm >= 60
),
r AS (SELECT *, h - ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY h) AS run FROM a)
SELECT station_id, MIN(report_hour) AS start_hour, MAX(report_hour) AS end_hour, COUNT(*) AS hours,
       MAX(rain_3h_mm) AS peak_3h_mm, MAX(rain_24h_mm) AS peak_24h_mm
FROM r GROUP BY station_id, run
