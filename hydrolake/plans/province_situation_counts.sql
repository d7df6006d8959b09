-- Station-hours per province and situation, all and complete.
SELECT province_name, water_situation, COUNT(*) AS station_hours,
       COUNT(*) FILTER (WHERE is_complete) AS complete_hours
FROM {{hourly_situation}}
GROUP BY province_name, water_situation
