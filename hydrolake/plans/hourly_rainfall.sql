-- Usable 15-minute rain rolled up to station-hours.
SELECT r.station_id,
       date_trunc('hour', r.observed_at) AS report_hour,
       CAST(SUM(CASE WHEN q.usable_for_report THEN r.rainfall_mm END) AS DECIMAL(38, 2)) AS rainfall_1h_mm,
       COUNT(*) AS reading_count,
       COUNT(CASE WHEN q.usable_for_report THEN r.rainfall_mm END) AS usable_count
FROM rainfall_15min r
JOIN quality_flag q ON r.quality_code = q.quality_code
WHERE r.station_id IS NOT NULL AND r.observed_at IS NOT NULL
GROUP BY 1, 2
