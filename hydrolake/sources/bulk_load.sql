-- Broken load rules of the rain table against an empty store.
WITH b AS (SELECT * FROM rainfall_15min),
ids AS (SELECT rainfall_id FROM b GROUP BY 1 HAVING COUNT(*) > 1),
keys AS (SELECT station_id, observed_at FROM b WHERE station_id IS NOT NULL AND observed_at IS NOT NULL
         GROUP BY 1, 2 HAVING COUNT(*) > 1),
c AS (
    SELECT 'not_null' AS rule, COUNT(*) FILTER (WHERE station_id IS NULL OR observed_at IS NULL
                                          OR quality_code IS NULL OR received_at IS NULL) AS n FROM b
    UNION ALL SELECT 'unknown_station', COUNT(*) FILTER (WHERE station_id IS NOT NULL
                                          AND station_id NOT IN (SELECT station_id FROM station)) FROM b
    UNION ALL SELECT 'unknown_quality', COUNT(*) FILTER (WHERE quality_code IS NOT NULL
                                          AND quality_code NOT IN (SELECT quality_code FROM quality_flag)) FROM b
    UNION ALL SELECT 'negative_rain', COUNT(*) FILTER (WHERE rainfall_mm < 0) FROM b
    UNION ALL SELECT 'duplicate_id', COUNT(*) FROM b WHERE rainfall_id IN (SELECT rainfall_id FROM ids)
    UNION ALL SELECT 'duplicate_key', COUNT(*) FROM b JOIN keys USING (station_id, observed_at)
)
SELECT rule, CAST(n AS BIGINT) AS violating_rows FROM c WHERE n > 0
