-- Report totals for each combination of basin, province and day, with all subtotals.
SELECT basin_name, province_name, CAST(report_hour AS DATE) AS report_date, COUNT(*) AS station_hours,
       COUNT(*) FILTER (is_complete) AS complete_hours, COUNT(DISTINCT station_code) AS stations,
       COUNT(DISTINCT station_code) FILTER (water_situation = 'OVER_BANK') AS over_bank_stations,
       CAST(MAX(rainfall_1h_mm) FILTER (is_complete) AS DECIMAL(38, 2)) AS peak_rainfall_1h_mm
FROM {{hourly_situation}} GROUP BY CUBE (basin_name, province_name, CAST(report_hour AS DATE)) HAVING COUNT(*) > 0
