-- Hourly usable rain over rain rows that arrived at most a day after observation.
WITH r AS (
    SELECT * FROM rainfall_15min
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND received_at IS NOT NULL
      AND date_diff('microsecond', observed_at, received_at) <= CAST(86400000000 AS BIGINT)
)
SELECT r.station_id, date_trunc('hour', r.observed_at) AS report_hour,
       CAST(SUM(CASE WHEN q.usable_for_report THEN r.rainfall_mm END) AS DECIMAL(38, 2)) AS rainfall_1h_mm,
       COUNT(*) AS reading_count,
       COUNT(CASE WHEN q.usable_for_report THEN r.rainfall_mm END) AS usable_count
FROM r JOIN quality_flag q ON r.quality_code = q.quality_code
GROUP BY 1, 2
