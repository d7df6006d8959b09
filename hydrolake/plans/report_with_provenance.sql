-- The certified report with its source period and data origin.
SELECT r.*, p.period_start, p.period_end, 'synthetic' AS data_origin
FROM {{hourly_situation}} r
CROSS JOIN (SELECT MIN(observed_at) AS period_start, MAX(observed_at) AS period_end FROM water_level_hourly) p
