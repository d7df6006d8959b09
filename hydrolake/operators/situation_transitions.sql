-- Changes of a station's situation between consecutive unique report rows.
WITH u AS (
    SELECT *, LAG(water_situation) OVER (PARTITION BY station_code ORDER BY report_hour) AS from_situation,
              LAG(report_hour) OVER (PARTITION BY station_code ORDER BY report_hour) AS prev_hour
    FROM {{unique_audit_rows}}
)
SELECT station_code, report_hour, from_situation, water_situation AS to_situation,
       date_diff('microsecond', prev_hour, report_hour) / 3.6e9 AS hours_since_previous
FROM u WHERE from_situation IS NOT NULL AND from_situation <> water_situation
