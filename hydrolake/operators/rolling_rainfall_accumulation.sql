-- Trailing 3-hour and 24-hour rain at every station-hour, by time.
WITH h AS (SELECT * FROM {{hourly_rainfall}})
SELECT a.station_id, a.report_hour, a.rainfall_1h_mm,
       (SELECT CAST(SUM(b.rainfall_1h_mm) AS DECIMAL(38, 2)) FROM h b
        WHERE b.station_id = a.station_id AND b.report_hour > a.report_hour - INTERVAL 3 HOUR
          AND b.report_hour <= a.report_hour) AS rain_3h_mm,
       (SELECT CAST(SUM(b.rainfall_1h_mm) AS DECIMAL(38, 2)) FROM h b
        WHERE b.station_id = a.station_id AND b.report_hour > a.report_hour - INTERVAL 24 HOUR
          AND b.report_hour <= a.report_hour) AS rain_24h_mm
FROM h a
