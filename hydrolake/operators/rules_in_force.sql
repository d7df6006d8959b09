-- Rules in force at 2025-10-13 00:00.
SELECT DISTINCT * FROM station_rule
WHERE effective_from <= TIMESTAMP '2025-10-13 00:00:00'
  AND (effective_to IS NULL OR TIMESTAMP '2025-10-13 00:00:00' < effective_to)
