-- Daily volume through each station from the latest usable discharges.
SELECT l.station_id, CAST(l.observed_at AS DATE) AS day, COUNT(*) AS hours,
       CAST(SUM(l.discharge_cms * 3600) AS DECIMAL(38, 2)) AS volume_m3,
       AVG(CAST(l.discharge_cms AS DOUBLE)) AS mean_discharge_cms
FROM {{latest_water_levels}} l JOIN quality_flag q ON l.quality_code = q.quality_code AND q.usable_for_report
WHERE l.discharge_cms IS NOT NULL
GROUP BY 1, 2
