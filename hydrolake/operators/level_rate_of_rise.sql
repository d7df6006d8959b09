-- Hour-on-hour level change from the latest usable readings.
WITH k AS (
    SELECT l.station_id, l.observed_at, l.water_level_m_msl
    FROM {{latest_water_levels}} l JOIN quality_flag q ON l.quality_code = q.quality_code AND q.usable_for_report
    WHERE l.water_level_m_msl IS NOT NULL
)
SELECT a.station_id, a.observed_at, a.water_level_m_msl, b.water_level_m_msl AS previous_level_m_msl,
       CAST(a.water_level_m_msl - b.water_level_m_msl AS DECIMAL(8, 3)) AS rise_m
FROM k a LEFT JOIN k b ON a.station_id = b.station_id AND b.observed_at = a.observed_at - INTERVAL 1 HOUR
