-- The latest level per station and time, on the station's own datum where both zero heights are known.
WITH zeros AS (SELECT DISTINCT station_id, vertical_datum, zero_height_m FROM datum_offset)
SELECT w.water_level_id, w.station_id, w.observed_at, w.water_level_m_msl, w.vertical_datum,
       s.vertical_datum AS station_datum,
       CAST(CASE WHEN w.vertical_datum = s.vertical_datum THEN w.water_level_m_msl
                 ELSE w.water_level_m_msl + f.zero_height_m - o.zero_height_m END AS DECIMAL(9, 3)) AS corrected_level_m,
       CASE WHEN w.vertical_datum = s.vertical_datum THEN 'none_needed'
            WHEN f.zero_height_m IS NOT NULL AND o.zero_height_m IS NOT NULL THEN 'converted'
            ELSE 'not_convertible' END AS correction
FROM {{latest_water_levels}} w
LEFT JOIN station s ON s.station_id = w.station_id
LEFT JOIN zeros f ON f.station_id = w.station_id AND f.vertical_datum = w.vertical_datum
LEFT JOIN zeros o ON o.station_id = w.station_id AND o.vertical_datum = s.vertical_datum
