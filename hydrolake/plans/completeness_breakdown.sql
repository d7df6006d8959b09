-- Report station-hours per completeness value.
SELECT is_complete, COUNT(*) AS station_hours FROM {{hourly_situation}} GROUP BY is_complete
