-- Rows breaking the declared checks.
SELECT 'bed_below_bank' AS check_name,
       CAST(COUNT(*) FILTER (WHERE riverbed_level_m_msl >= bank_level_m_msl) AS BIGINT) AS violating_rows
FROM station_rule
UNION ALL SELECT 'end_after_start', COUNT(*) FILTER (WHERE effective_to <= effective_from) FROM station_rule
UNION ALL SELECT 'rain_not_negative', COUNT(*) FILTER (WHERE rainfall_mm < 0) FROM rainfall_15min
