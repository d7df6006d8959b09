-- The certified report's rows of basin B1's stations over three and a half days. Station codes are unique.
SELECT * FROM {{hourly_situation}}
WHERE report_hour >= TIMESTAMP '2025-10-13 00:00:00' AND report_hour < TIMESTAMP '2025-10-16 12:00:00'
  AND station_code IN (SELECT station_code FROM station WHERE basin_code = 'B1')
