-- One witness each of null rain, suspect rain, a foreign datum and an incomplete hour.
SELECT 'null_rain' AS case_name, CAST(MIN(rainfall_id) AS VARCHAR) AS witness
FROM rainfall_15min WHERE rainfall_mm IS NULL HAVING MIN(rainfall_id) IS NOT NULL
UNION ALL
SELECT 'suspect_rain', CAST(MIN(rainfall_id) AS VARCHAR)
FROM rainfall_15min WHERE quality_code = 'S' HAVING MIN(rainfall_id) IS NOT NULL
UNION ALL
SELECT 'foreign_datum', CAST(MIN(w.water_level_id) AS VARCHAR)
FROM water_level_hourly w JOIN station s ON w.station_id = s.station_id
WHERE w.vertical_datum IS NOT NULL AND w.vertical_datum <> s.vertical_datum
HAVING MIN(w.water_level_id) IS NOT NULL
UNION ALL
SELECT * FROM (
    SELECT 'incomplete_hour', station_code || ' ' || strftime(report_hour, '%Y-%m-%d %H:%M:%S')
    FROM {{hourly_situation}}
    WHERE NOT is_complete
    ORDER BY station_code NULLS LAST, report_hour NULLS LAST
    LIMIT 1
)
