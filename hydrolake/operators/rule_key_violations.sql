-- Rule keys held by more than one rule row.
SELECT station_id, effective_from, COUNT(*) AS row_count
FROM station_rule GROUP BY station_id, effective_from HAVING COUNT(*) > 1
