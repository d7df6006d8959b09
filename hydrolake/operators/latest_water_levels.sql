-- Latest arrival per (station, time) of the level table.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id, observed_at
                                 ORDER BY received_at DESC NULLS LAST, water_level_id DESC) AS rn
    FROM water_level_hourly
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL
) WHERE rn = 1
