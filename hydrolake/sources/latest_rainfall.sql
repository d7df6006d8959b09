-- Latest arrival per (station, slot) of the rain table.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id, observed_at
                                 ORDER BY received_at DESC NULLS LAST, rainfall_id DESC) AS rn
    FROM rainfall_15min
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL
) WHERE rn = 1
