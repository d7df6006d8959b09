-- Pairs of distinct rules of one station whose intervals overlap.
WITH r AS (
    SELECT DISTINCT * FROM station_rule WHERE effective_to IS NULL OR effective_to > effective_from
)
SELECT a.station_id, a.effective_from AS first_from, a.effective_to AS first_to,
       b.effective_from AS second_from, b.effective_to AS second_to
FROM r a JOIN r b ON a.station_id = b.station_id AND a.effective_from < b.effective_from
WHERE a.effective_to IS NULL OR b.effective_from < a.effective_to
