-- Three stations per basin with the highest hourly rain over complete station-hours.
WITH per_station AS (
    SELECT basin_name, station_code, MAX(rainfall_1h_mm) AS max_rainfall_1h_mm
    FROM {{hourly_situation}}
    WHERE is_complete
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY basin_name
               ORDER BY max_rainfall_1h_mm DESC NULLS LAST, station_code) AS INTEGER) AS rank
    FROM per_station
)
SELECT basin_name, rank, station_code, max_rainfall_1h_mm FROM ranked WHERE rank <= 3
