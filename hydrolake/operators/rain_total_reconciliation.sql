-- Hourly totals against usable raw rain per station.
WITH h AS (
    SELECT station_id, CAST(COALESCE(SUM(rainfall_1h_mm), 0) AS DECIMAL(38, 2)) AS hourly_mm
    FROM {{hourly_rainfall}} GROUP BY station_id
),
r AS (
    SELECT r.station_id, SUM(r.rainfall_mm) AS raw
    FROM rainfall_15min r JOIN quality_flag q ON r.quality_code = q.quality_code AND q.usable_for_report
    WHERE r.observed_at IS NOT NULL AND r.station_id IS NOT NULL
    GROUP BY r.station_id
)
SELECT h.station_id, CAST(COALESCE(r.raw, 0) AS DECIMAL(38, 2)) AS raw_usable_mm, h.hourly_mm,
       CAST(h.hourly_mm - COALESCE(r.raw, 0) AS DECIMAL(38, 2)) AS difference
FROM h LEFT JOIN r ON h.station_id = r.station_id
