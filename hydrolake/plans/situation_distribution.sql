-- Complete station-hours per situation, largest first.
SELECT water_situation, COUNT(*) AS station_hours
FROM {{hourly_situation}}
WHERE is_complete
GROUP BY water_situation
ORDER BY station_hours DESC, water_situation
