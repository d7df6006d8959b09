-- Level rows that yield no report row, with the first reason.
WITH st AS (
    SELECT s.station_id,
           (s.basin_code IN (SELECT basin_code FROM basin)
            AND s.province_code IN (SELECT province_code FROM province)
            AND s.agency_code IN (SELECT agency_code FROM agency)) AS ok
    FROM station s
),
r AS (
    SELECT w.water_level_id, w.station_id, w.observed_at,
           CASE WHEN w.station_id IS NULL THEN 'null_station'
                WHEN NOT EXISTS (SELECT 1 FROM station s WHERE s.station_id = w.station_id) THEN 'unknown_station'
                WHEN NOT COALESCE((SELECT st.ok FROM st WHERE st.station_id = w.station_id), FALSE) THEN 'station_lookup'
                WHEN NOT EXISTS (SELECT 1 FROM quality_flag q WHERE q.quality_code = w.quality_code) THEN 'quality'
                WHEN NOT EXISTS (SELECT 1 FROM station_rule ru WHERE ru.station_id = w.station_id
                                 AND ru.effective_from <= w.observed_at) THEN 'no_rule'
           END AS reason
    FROM water_level_hourly w
)
SELECT * FROM r WHERE reason IS NOT NULL
