-- Stored levels after merging every batch: the latest arrival per station and hour.
SELECT * FROM {{latest_water_levels}}
