-- The refreshed report equals the audit report over every fact row.
SELECT * FROM {{hourly_situation_audit}}
