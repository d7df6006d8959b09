-- The certified station-hour report, stated over the raw tables.
-- Capacity percent and band tests use integer millimetres so that no
-- floating-point division touches the rounding: num = level - bed, den = bank - bed.
WITH rain AS (
    SELECT r.station_id,
           date_trunc('hour', r.observed_at) AS report_hour,
           CAST(SUM(CASE WHEN q.usable_for_report THEN r.rainfall_mm END) AS DECIMAL(38, 2)) AS rainfall_1h_mm,
           COUNT(*) AS reading_count,
           COUNT(CASE WHEN q.usable_for_report THEN r.rainfall_mm END) AS usable_count
    FROM rainfall_15min r
    JOIN quality_flag q ON r.quality_code = q.quality_code
    WHERE r.station_id IS NOT NULL AND r.observed_at IS NOT NULL
    GROUP BY 1, 2
),
lv AS (
    SELECT w.observed_at, w.station_id, w.water_level_m_msl, w.discharge_cms, w.vertical_datum,
           q.usable_for_report AS usable,
           s.station_code, s.station_name, b.basin_name, p.province_name, a.agency_name,
           s.vertical_datum AS station_datum,
           ru.bank_level_m_msl AS bank,
           CAST(ROUND((w.water_level_m_msl - ru.riverbed_level_m_msl) * 1000) AS BIGINT) AS num,
           CAST(ROUND((ru.bank_level_m_msl - ru.riverbed_level_m_msl) * 1000) AS BIGINT) AS den
    FROM water_level_hourly w
    JOIN quality_flag q ON w.quality_code = q.quality_code
    JOIN station s ON w.station_id = s.station_id
    JOIN basin b ON s.basin_code = b.basin_code
    JOIN province p ON s.province_code = p.province_code
    JOIN agency a ON s.agency_code = a.agency_code
    JOIN station_rule ru ON ru.station_id = w.station_id AND ru.effective_from <= w.observed_at
)
SELECT lv.observed_at AS report_hour, lv.station_code, lv.station_name, lv.basin_name,
       lv.province_name, lv.agency_name, rain.rainfall_1h_mm, lv.water_level_m_msl, lv.discharge_cms,
       CASE WHEN lv.den <> 0 THEN CAST(CAST(sign(lv.num) * sign(lv.den)
            * ((20000 * abs(lv.num) + abs(lv.den)) // (2 * abs(lv.den))) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(8, 2))
       END AS channel_capacity_percent,
       CASE WHEN NOT lv.usable THEN 'NO_DATA'
            WHEN lv.vertical_datum IS NOT NULL AND lv.station_datum IS NOT NULL
                 AND lv.vertical_datum <> lv.station_datum THEN 'DATUM_MISMATCH'
            WHEN lv.water_level_m_msl > lv.bank THEN 'OVER_BANK'
            WHEN (lv.den > 0 AND 100 * lv.num > 70 * lv.den) OR (lv.den < 0 AND 100 * lv.num < 70 * lv.den) THEN 'HIGH'
            WHEN (lv.den > 0 AND 100 * lv.num > 30 * lv.den) OR (lv.den < 0 AND 100 * lv.num < 30 * lv.den) THEN 'NORMAL'
            WHEN (lv.den > 0 AND 100 * lv.num > 10 * lv.den) OR (lv.den < 0 AND 100 * lv.num < 10 * lv.den) THEN 'LOW'
            ELSE 'CRITICAL_LOW'
       END AS water_situation,
       COALESCE(rain.reading_count = 4 AND rain.usable_count = 4 AND lv.usable
                AND lv.vertical_datum = lv.station_datum, FALSE) AS is_complete
FROM lv
LEFT JOIN rain ON rain.station_id = lv.station_id AND rain.report_hour = lv.observed_at
