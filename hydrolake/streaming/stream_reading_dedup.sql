-- First arrival per station and slot among rain rows at most a day late.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id, observed_at ORDER BY received_at, rainfall_id) AS rn
    FROM rainfall_15min
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND received_at IS NOT NULL
      AND date_diff('microsecond', observed_at, received_at) <= CAST(86400000000 AS BIGINT)
) WHERE rn = 1
