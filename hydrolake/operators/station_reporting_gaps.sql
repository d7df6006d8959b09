-- Runs of consecutive hours without any level reading, per station.
WITH m AS (
    SELECT *, epoch_us(hour_start) // 3600000000 AS h FROM {{missing_level_hours}}
),
r AS (SELECT *, h - ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY h) AS run FROM m)
SELECT station_id, MIN(hour_start) AS gap_start, MAX(hour_start) AS gap_end, COUNT(*) AS missing_hours
FROM r GROUP BY station_id, run
