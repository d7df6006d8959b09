-- Runs of over-bank hours at exact one-hour steps.
WITH o AS (
    SELECT *, epoch_us(report_hour) // 3600000000 AS h, epoch_us(report_hour) % 3600000000 AS phase
    FROM {{unique_audit_rows}} WHERE water_situation = 'OVER_BANK'
),
i AS (
    SELECT *, h - ROW_NUMBER() OVER (PARTITION BY station_code, phase ORDER BY h) AS island FROM o
)
SELECT station_code, MIN(report_hour) AS start_hour, MAX(report_hour) AS end_hour, COUNT(*) AS hours,
       MAX(water_level_m_msl) AS peak_level_m_msl
FROM i GROUP BY station_code, phase, island
