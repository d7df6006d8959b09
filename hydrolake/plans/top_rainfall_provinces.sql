-- Ten provinces with the highest hourly rain over complete station-hours.
SELECT province_name, MAX(rainfall_1h_mm) AS max_rainfall_1h_mm
FROM {{hourly_situation}}
WHERE is_complete
GROUP BY province_name
ORDER BY max_rainfall_1h_mm DESC NULLS LAST, province_name
LIMIT 10
