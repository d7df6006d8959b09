-- Complete station-hours of the certified report.
SELECT * FROM {{hourly_situation}} WHERE is_complete
