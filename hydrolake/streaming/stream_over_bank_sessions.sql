-- Over-bank readings of a station at most six hours apart, joined into alarms.
WITH over_bank AS (
    SELECT w.station_id, w.observed_at, w.water_level_m_msl - r.bank_level_m_msl AS over_m
    FROM water_level_hourly w JOIN station s ON s.station_id = w.station_id
    JOIN quality_flag q ON q.quality_code = w.quality_code AND q.usable_for_report
    JOIN station_rule r ON r.station_id = w.station_id AND r.effective_from <= w.observed_at
        AND (r.effective_to IS NULL OR w.observed_at < r.effective_to)
    WHERE w.received_at - w.observed_at <= INTERVAL 24 HOUR AND w.water_level_m_msl > r.bank_level_m_msl
      AND COALESCE(w.vertical_datum = s.vertical_datum, TRUE)
),
marked AS (
    SELECT *, COALESCE(observed_at - LAG(observed_at) OVER w > INTERVAL 6 HOUR, TRUE) AS begins
    FROM over_bank WINDOW w AS (PARTITION BY station_id ORDER BY observed_at)
),
numbered AS (SELECT *, SUM(begins::INT) OVER (PARTITION BY station_id ORDER BY observed_at) AS alarm FROM marked)
SELECT station_id, MIN(observed_at) AS first_at, MAX(observed_at) AS last_at, CAST(MAX(over_m) AS DECIMAL(8, 3)) AS peak_over_bank_m
FROM numbered GROUP BY station_id, alarm
