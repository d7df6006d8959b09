-- Every situation with its station-hours and whether it occurs.
WITH states(water_situation) AS (
    VALUES ('NO_DATA'), ('DATUM_MISMATCH'), ('OVER_BANK'), ('HIGH'), ('NORMAL'), ('LOW'), ('CRITICAL_LOW')
),
counts AS (SELECT water_situation, COUNT(*) AS n FROM {{hourly_situation}} GROUP BY 1)
SELECT s.water_situation, CAST(COALESCE(c.n, 0) AS BIGINT) AS station_hours, COALESCE(c.n, 0) > 0 AS occurs
FROM states s LEFT JOIN counts c ON s.water_situation = c.water_situation
