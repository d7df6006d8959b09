-- One open-ended generated rule per station.
SELECT station_id, TIMESTAMP '2026-07-21 00:00:00' AS effective_from, CAST(NULL AS TIMESTAMP) AS effective_to,
       CAST(4 + 0.1 * ((station_id % 20 + 20) % 20) AS DECIMAL(7, 3)) AS riverbed_level_m_msl,
       CAST(8 + 0.1 * ((station_id % 20 + 20) % 20) AS DECIMAL(7, 3)) AS bank_level_m_msl,
       'generated-v1' AS rule_version
FROM station
