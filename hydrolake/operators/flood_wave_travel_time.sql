-- The delay at which each station's rises follow those of its three nearest neighbours in the basin best.
WITH rises AS (SELECT station_id, observed_at, rise_m::DOUBLE AS rise FROM {{level_rate_of_rise}} WHERE rise_m IS NOT NULL),
places AS (
    SELECT station_id, basin_code, latitude::DOUBLE AS lat, longitude::DOUBLE AS lon FROM station
    WHERE NOT (latitude = 0 AND longitude = 0) AND abs(latitude) <= 90 AND abs(longitude) <= 180
      AND station_id IN (SELECT station_id FROM rises)
),
neighbours AS (
    SELECT a.station_id, b.station_id AS neighbour_id,
           2 * 6371 * asin(sqrt(sin(radians(a.lat - b.lat) / 2) ^ 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ^ 2)) AS distance_km
    FROM places a JOIN places b ON a.basin_code = b.basin_code AND a.station_id <> b.station_id
    QUALIFY ROW_NUMBER() OVER (PARTITION BY a.station_id ORDER BY distance_km, b.station_id) <= 3
),
delays AS (
    SELECT n.station_id, n.neighbour_id, n.distance_km, d.i AS delay_hours, corr(x.rise, y.rise) AS correlation, COUNT(*) AS matches
    FROM neighbours n CROSS JOIN range(-24, 25) d(i) JOIN rises x ON x.station_id = n.station_id
    JOIN rises y ON y.station_id = n.neighbour_id AND y.observed_at = x.observed_at - to_hours(d.i)
    GROUP BY ALL HAVING COUNT(*) >= 72 AND MIN(x.rise) < MAX(x.rise) AND MIN(y.rise) < MAX(y.rise)
),
best AS (FROM delays QUALIFY correlation >= MAX(correlation) OVER (PARTITION BY station_id, neighbour_id) - 1e-9)
SELECT station_id, neighbour_id, distance_km, CAST(delay_hours AS INTEGER) AS delay_hours, correlation, matches FROM best
QUALIFY ROW_NUMBER() OVER (PARTITION BY station_id, neighbour_id ORDER BY abs(delay_hours), delay_hours DESC) = 1
