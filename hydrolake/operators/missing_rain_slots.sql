-- Quarter-hour slots of each station without any rain reading.
WITH slots AS (
    SELECT s.station_id, TIMESTAMP '2025-10-06 00:00:00' + INTERVAL 15 MINUTE * k AS slot_start
    FROM station s CROSS JOIN range(1344) t(k)
)
SELECT station_id, slot_start FROM slots
EXCEPT
SELECT station_id, observed_at FROM rainfall_15min
