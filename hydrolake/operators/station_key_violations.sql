-- Repeated station ids and codes.
SELECT 'station_id' AS key_name, CAST(station_id AS VARCHAR) AS key_value, COUNT(*) AS row_count
FROM station GROUP BY station_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'station_code', station_code, COUNT(*) FROM station GROUP BY station_code HAVING COUNT(*) > 1
