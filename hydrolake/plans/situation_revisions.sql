-- Unique station-hours of the final report that the report of two hours after each hour lacks or shows differently.
WITH final AS (
    WITH rainfall_15min AS (FROM {{ingest_rainfall}}), water_level_hourly AS (FROM {{ingest_water_levels}})
    FROM {{hourly_situation_audit}}
),
early_rain AS (FROM rainfall_15min WHERE received_at < date_trunc('hour', observed_at) + INTERVAL 2 HOUR),
early_levels AS (FROM water_level_hourly WHERE received_at < date_trunc('hour', observed_at) + INTERVAL 2 HOUR),
first AS (
    WITH rainfall_15min AS (WITH rainfall_15min AS (FROM early_rain) FROM {{ingest_rainfall}}),
         water_level_hourly AS (WITH water_level_hourly AS (FROM early_levels) FROM {{ingest_water_levels}})
    FROM {{hourly_situation_audit}}
)
SELECT n.station_code, n.report_hour, o.rainfall_1h_mm AS first_rainfall_1h_mm, n.rainfall_1h_mm AS final_rainfall_1h_mm,
       o.water_level_m_msl AS first_water_level_m_msl, n.water_level_m_msl AS final_water_level_m_msl,
       o.water_situation AS first_water_situation, n.water_situation AS final_water_situation,
       o.is_complete AS first_is_complete, n.is_complete AS final_is_complete
FROM (FROM final QUALIFY COUNT(*) OVER (PARTITION BY station_code, report_hour) = 1) n
LEFT JOIN first o ON o.station_code = n.station_code AND o.report_hour = n.report_hour
WHERE o.station_code IS NULL
   OR (o.rainfall_1h_mm, o.water_level_m_msl, o.water_situation, o.is_complete)
      IS DISTINCT FROM (n.rainfall_1h_mm, n.water_level_m_msl, n.water_situation, n.is_complete)
