-- Stations whose three lookup codes resolve, with the lookup names.
SELECT s.station_id, s.station_code, s.station_name, b.basin_name, p.province_name, a.agency_name,
       s.latitude, s.longitude, s.vertical_datum
FROM station s
JOIN basin b ON s.basin_code = b.basin_code
JOIN province p ON s.province_code = p.province_code
JOIN agency a ON s.agency_code = a.agency_code
