-- Every rain row with its observation date.
SELECT *, CAST(observed_at AS DATE) AS obs_date FROM rainfall_15min
