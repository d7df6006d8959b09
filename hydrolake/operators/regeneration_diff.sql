-- Rain rows of the raw table against its curated rebuild, as a multiset difference.
WITH a AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY rainfall_id, station_id, observed_at, rainfall_mm,
                                               quality_code, received_at) AS k FROM rainfall_15min),
b AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY rainfall_id, station_id, observed_at, rainfall_mm,
                                               quality_code, received_at) AS k FROM {{ingest_rainfall}})
SELECT 'only_in_a' AS side, rainfall_id, station_id, observed_at, rainfall_mm, quality_code, received_at
FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'only_in_b', rainfall_id, station_id, observed_at, rainfall_mm, quality_code, received_at
FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
