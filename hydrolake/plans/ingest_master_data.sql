-- Rows read, written and quarantined per curated dimension table.
WITH st AS (
    SELECT * FROM station
    WHERE basin_code IN (SELECT basin_code FROM basin) AND province_code IN (SELECT province_code FROM province)
      AND agency_code IN (SELECT agency_code FROM agency)
      AND length(station_code) <= 20 AND length(station_name) <= 200
),
ru AS (
    SELECT DISTINCT * FROM station_rule
    WHERE station_id IN (SELECT station_id FROM st)
      AND riverbed_level_m_msl IS NOT NULL AND bank_level_m_msl IS NOT NULL AND rule_version IS NOT NULL
      AND riverbed_level_m_msl < bank_level_m_msl
      AND (effective_to IS NULL OR effective_to > effective_from) AND length(rule_version) <= 40
),
c AS (
    SELECT 'agency' AS table_name, (SELECT COUNT(*) FROM agency) AS r, (SELECT COUNT(*) FROM agency) AS w
    UNION ALL SELECT 'basin', (SELECT COUNT(*) FROM basin), (SELECT COUNT(*) FROM basin)
    UNION ALL SELECT 'province', (SELECT COUNT(*) FROM province), (SELECT COUNT(*) FROM province)
    UNION ALL SELECT 'quality_flag', (SELECT COUNT(*) FROM quality_flag), (SELECT COUNT(*) FROM quality_flag)
    UNION ALL SELECT 'station', (SELECT COUNT(*) FROM station), (SELECT COUNT(*) FROM st)
    UNION ALL SELECT 'station_rule', (SELECT COUNT(*) FROM station_rule), (SELECT COUNT(*) FROM ru)
)
SELECT table_name, CAST(r AS BIGINT) AS rows_read, CAST(w AS BIGINT) AS rows_written,
       CAST(r - w AS BIGINT) AS rows_quarantined
FROM c
