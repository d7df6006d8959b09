-- Stored rain after merging every batch: the latest arrival per station and slot.
SELECT * FROM {{latest_rainfall}}
