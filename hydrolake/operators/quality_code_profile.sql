-- Rows per stored quality code with the applying policy and null measures.
WITH c AS (
    SELECT 'rainfall_15min' AS fact, quality_code, COUNT(*) AS row_count,
           COUNT(*) FILTER (WHERE rainfall_mm IS NULL) AS null_measure_rows
    FROM rainfall_15min GROUP BY quality_code
    UNION ALL
    SELECT 'water_level_hourly', quality_code, COUNT(*), COUNT(*) FILTER (WHERE water_level_m_msl IS NULL)
    FROM water_level_hourly GROUP BY quality_code
)
SELECT c.fact, c.quality_code, q.usable_for_report, c.row_count, c.null_measure_rows
FROM c LEFT JOIN quality_flag q ON c.quality_code = q.quality_code
