-- Share of complete station-hours per station.
SELECT station_code, COUNT(*) AS report_rows,
       CAST(COUNT(*) FILTER (WHERE is_complete) AS BIGINT) AS complete_rows,
       CAST(COUNT(*) FILTER (WHERE is_complete) AS DOUBLE) / COUNT(*) AS complete_share
FROM {{hourly_situation}}
GROUP BY station_code
