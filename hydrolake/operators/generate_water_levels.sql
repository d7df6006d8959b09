-- Generated hourly levels and discharges for the stations over 84 hours.
WITH s AS (SELECT station_id, ROW_NUMBER() OVER (ORDER BY station_id) AS r, COUNT(*) OVER () AS total FROM station),
g AS (SELECT station_id, r AS s, k AS slot, k * total + r - 1 AS n FROM s CROSS JOIN range(84) t(k))
SELECT CAST(n + 1 AS BIGINT) AS water_level_id, station_id,
       TIMESTAMP '2026-07-21 00:00:00' + INTERVAL 1 HOUR * slot AS observed_at,
       CASE WHEN n % 1301 <> 0 THEN CAST(6.5 + 0.1 * (s % 20) + 0.035 * (slot % 48) AS DECIMAL(7, 3)) END
           AS water_level_m_msl,
       CASE WHEN n % 1301 <> 0 THEN CAST(20 + ((13 * s + n) % 2500) / 10.0 AS DECIMAL(10, 2)) END AS discharge_cms,
       CASE WHEN n % 4093 = 0 THEN 'LOCAL' ELSE 'MSL1915' END AS vertical_datum,
       CASE WHEN n % 1301 = 0 THEN 'M' WHEN n % 503 = 0 THEN 'S' WHEN n % 19 = 0 THEN 'P' ELSE 'V' END AS quality_code,
       TIMESTAMP '2026-07-21 00:00:00' + INTERVAL 1 HOUR * slot + INTERVAL 1 MINUTE * (4 + n % 12) AS received_at
FROM g
