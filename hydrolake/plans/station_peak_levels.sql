-- Highest trustworthy level per station and its earliest hour.
WITH t AS (
    SELECT * FROM {{hourly_situation}}
    WHERE water_level_m_msl IS NOT NULL AND water_situation NOT IN ('NO_DATA', 'DATUM_MISMATCH')
),
peak AS (SELECT station_code, MAX(water_level_m_msl) AS peak_level_m_msl, COUNT(*) AS usable_rows FROM t GROUP BY 1)
SELECT p.station_code, p.peak_level_m_msl,
       (SELECT MIN(t.report_hour) FROM t WHERE t.station_code = p.station_code
                                      AND t.water_level_m_msl = p.peak_level_m_msl) AS peak_hour,
       p.usable_rows
FROM peak p
