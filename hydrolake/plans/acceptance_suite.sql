-- Acceptance checks on the tables and the certified report.
WITH rep AS (SELECT * FROM {{hourly_situation}}),
dup AS (SELECT station_code, report_hour FROM rep GROUP BY 1, 2 HAVING COUNT(*) > 1),
c AS (
    SELECT 'rain_rows' AS check_name, COUNT(*) AS n FROM rainfall_15min
    UNION ALL SELECT 'level_rows', COUNT(*) FROM water_level_hourly
    UNION ALL SELECT 'report_rows', COUNT(*) FROM rep
    UNION ALL SELECT 'grain_guard', COUNT(*) FROM dup
    UNION ALL SELECT 'null_rain', COUNT(*) FROM rainfall_15min WHERE rainfall_mm IS NULL
    UNION ALL SELECT 'suspect_rain', COUNT(*) FROM rainfall_15min WHERE quality_code = 'S'
    UNION ALL SELECT 'foreign_datum', COUNT(*) FROM water_level_hourly w JOIN station s ON w.station_id = s.station_id
              WHERE w.vertical_datum IS NOT NULL AND w.vertical_datum <> s.vertical_datum
    UNION ALL SELECT 'incomplete_hour', COUNT(*) FROM rep WHERE NOT is_complete
),
p AS (
    SELECT 'rain_period' AS check_name, MIN(observed_at) AS lo, MAX(observed_at) AS hi,
           TIMESTAMP '2025-10-06 00:00:00' AS elo, TIMESTAMP '2025-10-19 23:45:00' AS ehi FROM rainfall_15min
    UNION ALL
    SELECT 'level_period', MIN(observed_at), MAX(observed_at),
           TIMESTAMP '2025-10-06 00:00:00', TIMESTAMP '2025-10-19 23:00:00' FROM water_level_hourly
)
SELECT check_name, CASE WHEN check_name = 'grain_guard' THEN n = 0 ELSE n > 0 END AS passed,
       CAST(n AS VARCHAR) AS observed
FROM c
UNION ALL
SELECT check_name, COALESCE(lo = elo AND hi = ehi, FALSE),
       strftime(lo, '%Y-%m-%d %H:%M:%S') || '/' || strftime(hi, '%Y-%m-%d %H:%M:%S')
FROM p
