-- Generated 15-minute rain for the stations over 84 hours.
WITH s AS (SELECT station_id, ROW_NUMBER() OVER (ORDER BY station_id) AS r, COUNT(*) OVER () AS total FROM station),
g AS (SELECT station_id, r AS s, k AS slot, k * total + r - 1 AS n FROM s CROSS JOIN range(336) t(k))
SELECT CAST(n + 1 AS BIGINT) AS rainfall_id, station_id,
       TIMESTAMP '2026-07-21 00:00:00' + INTERVAL 15 MINUTE * slot AS observed_at,
       CAST(CASE WHEN n % 997 = 0 THEN NULL WHEN n % 29 < 4 THEN ((7 * s + n) % 180) / 10.0 ELSE 0 END
            AS DECIMAL(8, 2)) AS rainfall_mm,
       CASE WHEN n % 997 = 0 THEN 'M' WHEN n % 389 = 0 THEN 'S' WHEN n % 17 = 0 THEN 'P' ELSE 'V' END AS quality_code,
       TIMESTAMP '2026-07-21 00:00:00' + INTERVAL 15 MINUTE * slot + INTERVAL 1 MINUTE * (2 + n % 8) AS received_at
FROM g
