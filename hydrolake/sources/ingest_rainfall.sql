-- Curated rain: valid readings, one per id, the latest arrival per station and slot.
WITH r AS (SELECT DISTINCT * FROM rainfall_15min),
v AS (
    SELECT * FROM r
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND quality_code IS NOT NULL
      AND received_at IS NOT NULL
      AND station_id IN (SELECT station_id FROM station)
      AND quality_code IN (SELECT quality_code FROM quality_flag)
      AND (rainfall_mm IS NULL OR rainfall_mm >= 0)
)
SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id, observed_at ORDER BY received_at DESC, rainfall_id DESC) AS rn
    FROM v
) WHERE rn = 1
