-- Hourly rain per quarter-degree cell: complete gauges within 50 km, weighted by inverse squared distance.
WITH slots AS (
    SELECT r.station_id, time_bucket(INTERVAL 15 MINUTE, r.observed_at) AS slot, r.rainfall_mm, q.usable_for_report,
           ROW_NUMBER() OVER (PARTITION BY r.station_id, time_bucket(INTERVAL 15 MINUTE, r.observed_at)
                              ORDER BY r.received_at DESC, r.rainfall_id DESC) AS rn
    FROM {{ingest_rainfall}} r JOIN quality_flag q ON r.quality_code = q.quality_code
),
hours AS (
    SELECT station_id, date_trunc('hour', slot) AS report_hour, CAST(SUM(rainfall_mm) AS DOUBLE) AS mm
    FROM slots WHERE rn = 1 AND usable_for_report AND rainfall_mm IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) = 4
),
cells AS (
    SELECT -90 + (la.i + 0.5) / 4 AS clat, -180 + (lo.i + 0.5) / 4 AS clon
    FROM range(720) la(i), range(1440) lo(i)
),
reach AS (
    SELECT station_id, clat, clon,
           2 * 6371 * asin(sqrt(sin(radians(latitude - clat) / 2) ^ 2
               + cos(radians(latitude)) * cos(radians(clat)) * sin(radians(longitude - clon) / 2) ^ 2)) AS km
    FROM station JOIN cells ON abs(latitude - clat) < 1
    WHERE NOT (latitude = 0 AND longitude = 0) AND abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT CAST(clat AS DECIMAL(6, 3)) AS cell_latitude, CAST(clon AS DECIMAL(6, 3)) AS cell_longitude, report_hour,
       COUNT(*) AS stations, SUM(mm / greatest(km, 1) ^ 2) / SUM(1 / greatest(km, 1) ^ 2) AS rain_mm
FROM hours JOIN reach USING (station_id) WHERE km <= 50 GROUP BY 1, 2, 3
