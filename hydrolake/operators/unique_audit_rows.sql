-- Audit report rows whose (station, hour) key is held once.
SELECT station_code, report_hour, MAX(water_situation) AS water_situation,
       MAX(water_level_m_msl) AS water_level_m_msl
FROM {{hourly_situation_audit}}
WHERE report_hour IS NOT NULL
GROUP BY station_code, report_hour
HAVING COUNT(*) = 1
