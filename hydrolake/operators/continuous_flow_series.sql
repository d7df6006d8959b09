-- One discharge per station and hour: measured, by the rating curve, interpolated over up to six hours, or missing.
WITH rules AS (SELECT DISTINCT * FROM station_rule),
usable AS (SELECT quality_code FROM quality_flag WHERE usable_for_report),
depths AS (
    SELECT w.station_id, w.observed_at, MAX(r.riverbed_level_m_msl) AS bed
    FROM (SELECT DISTINCT station_id, observed_at FROM water_level_hourly) w JOIN rules r ON r.station_id = w.station_id
        AND r.effective_from <= w.observed_at AND (r.effective_to IS NULL OR w.observed_at < r.effective_to)
    GROUP BY 1, 2 HAVING COUNT(*) = 1 AND COUNT(r.riverbed_level_m_msl) = 1
),
pairs AS (
    SELECT w.station_id, w.water_level_m_msl - d.bed AS depth, ln(w.discharge_cms::DOUBLE) AS y,
           ln((w.water_level_m_msl - d.bed)::DOUBLE) AS x
    FROM water_level_hourly w JOIN depths d USING (station_id, observed_at) JOIN usable USING (quality_code)
    WHERE w.discharge_cms > 0 AND w.water_level_m_msl > d.bed
),
curves AS (
    SELECT station_id, regr_slope(y, x) AS b, exp(regr_intercept(y, x)) AS a
    FROM pairs GROUP BY 1 HAVING COUNT(*) >= 24 AND COUNT(DISTINCT depth) >= 2
),
known AS (
    SELECT l.station_id, l.observed_at, COALESCE(l.discharge_cms::DOUBLE, a * (l.water_level_m_msl - d.bed)::DOUBLE ^ b) AS flow,
           CASE WHEN l.discharge_cms IS NULL THEN 'rated' ELSE 'measured' END AS origin
    FROM {{latest_water_levels}} l JOIN usable USING (quality_code)
    LEFT JOIN depths d ON d.station_id = l.station_id AND d.observed_at = l.observed_at AND l.water_level_m_msl > d.bed
    LEFT JOIN curves c ON c.station_id = l.station_id
),
slots AS (
    SELECT s.station_id, h.i, TIMESTAMP '2025-10-06' + to_hours(h.i) AS hour_start, k.flow, k.origin
    FROM station s CROSS JOIN range(336) h(i)
    LEFT JOIN known k ON k.station_id = s.station_id AND k.observed_at = TIMESTAMP '2025-10-06' + to_hours(h.i) AND k.flow IS NOT NULL
),
near AS (
    SELECT *, MAX(CASE WHEN flow IS NOT NULL THEN i END) OVER (PARTITION BY station_id ORDER BY i) AS lo,
           MIN(CASE WHEN flow IS NOT NULL THEN i END) OVER (PARTITION BY station_id ORDER BY i DESC) AS hi
    FROM slots
)
SELECT n.station_id, n.hour_start,
       CASE WHEN n.flow IS NOT NULL THEN n.flow
            WHEN hi - lo <= 7 THEN p.flow + (q.flow - p.flow) * (n.i - lo) / (hi - lo) END AS discharge_cms,
       CASE WHEN n.flow IS NOT NULL THEN n.origin WHEN hi - lo <= 7 THEN 'interpolated' ELSE 'missing' END AS origin
FROM near n LEFT JOIN slots p ON p.station_id = n.station_id AND p.i = n.lo
LEFT JOIN slots q ON q.station_id = n.station_id AND q.i = n.hi
