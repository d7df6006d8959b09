-- Hours of each station without any level reading.
WITH hours AS (
    SELECT s.station_id, TIMESTAMP '2025-10-06 00:00:00' + INTERVAL 1 HOUR * k AS hour_start
    FROM station s CROSS JOIN range(336) t(k)
)
SELECT station_id, hour_start FROM hours
EXCEPT
SELECT station_id, observed_at FROM water_level_hourly
