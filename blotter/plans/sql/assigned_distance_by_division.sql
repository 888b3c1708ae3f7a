SELECT division, avg(distance_km) AS average_distance, count(*) AS crime_count FROM (
SELECT f.*, s.division, (2 * 6371.0 * asin(sqrt(CASE WHEN pow(sin((s.station_lat - f.lat) * (3.14 / 180.0) / 2), 2) + cos(f.lat * (3.14 / 180.0)) * cos(s.station_lat * (3.14 / 180.0)) * pow(sin((s.station_lon - f.lon) * (3.14 / 180.0) / 2), 2) > 1 THEN 1.0 ELSE pow(sin((s.station_lat - f.lat) * (3.14 / 180.0) / 2), 2) + cos(f.lat * (3.14 / 180.0)) * cos(s.station_lat * (3.14 / 180.0)) * pow(sin((s.station_lon - f.lon) * (3.14 / 180.0) / 2), 2) END))) AS distance_km
FROM (SELECT * FROM incidents WHERE weapon_used_cd LIKE '1__' AND lat <> 0 AND lon <> 0) AS f JOIN stations AS s
  ON s.prec = f.area AND s.station_lat IS NOT NULL AND s.station_lon IS NOT NULL
) AS a GROUP BY 1
