-- Per basin and hour: station-hours, stations, state counts, top percent and total rain.
SELECT basin_name, report_hour, COUNT(*) AS station_hours,
       COUNT(DISTINCT station_code) AS stations,
       COUNT(*) FILTER (WHERE water_situation = 'OVER_BANK') AS over_bank_hours,
       COUNT(*) FILTER (WHERE water_situation = 'HIGH') AS high_hours,
       COUNT(*) FILTER (WHERE water_situation = 'NO_DATA') AS no_data_hours,
       MAX(channel_capacity_percent) AS max_percent,
       CAST(SUM(rainfall_1h_mm) AS DECIMAL(38, 2)) AS total_rain_mm
FROM {{hourly_situation}}
GROUP BY basin_name, report_hour
