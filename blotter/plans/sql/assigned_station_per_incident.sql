SELECT l.dr_no, l.area, s.division, (2 * 6371.0 * asin(sqrt(CASE WHEN pow(sin((s.station_lat - l.lat) * (pi() / 180.0) / 2), 2) + cos(l.lat * (pi() / 180.0)) * cos(s.station_lat * (pi() / 180.0)) * pow(sin((s.station_lon - l.lon) * (pi() / 180.0) / 2), 2) > 1 THEN 1.0 ELSE pow(sin((s.station_lat - l.lat) * (pi() / 180.0) / 2), 2) + cos(l.lat * (pi() / 180.0)) * cos(s.station_lat * (pi() / 180.0)) * pow(sin((s.station_lon - l.lon) * (pi() / 180.0) / 2), 2) END))) AS distance_km
FROM (SELECT dr_no, area, lat, lon FROM incidents WHERE lat <> 0 AND lon <> 0) AS l LEFT JOIN stations AS s ON s.prec = l.area
