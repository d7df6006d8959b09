-- Report keys held by more than one row.
SELECT station_code, report_hour, COUNT(*) AS row_count
FROM {{hourly_situation}}
GROUP BY station_code, report_hour
HAVING COUNT(*) > 1
