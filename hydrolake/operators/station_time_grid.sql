-- Quarter-hour grid of the stations over fourteen days, numbered slot by slot.
WITH s AS (SELECT station_id, ROW_NUMBER() OVER (ORDER BY station_id) AS r, COUNT(*) OVER () AS total FROM station)
SELECT CAST(k * total + r - 1 AS BIGINT) AS n, station_id,
       TIMESTAMP '2025-10-06 00:00:00' + INTERVAL 15 MINUTE * k AS slot_time
FROM s CROSS JOIN range(1344) t(k)
