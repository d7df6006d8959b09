-- Level readings matched by more than one started rule row.
WITH l AS (
    SELECT DISTINCT water_level_id, station_id, observed_at FROM water_level_hourly
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL
)
SELECT l.water_level_id, l.station_id, l.observed_at, COUNT(*) AS matching_rules
FROM l JOIN station_rule r ON r.station_id = l.station_id AND r.effective_from <= l.observed_at
GROUP BY 1, 2, 3
HAVING COUNT(*) > 1
