SELECT dr_no, area, nearest_prec, division, distance_km FROM (
SELECT * EXCLUDE (rn) FROM (
    SELECT p.*, s.prec AS nearest_prec, s.division,
           (2 * 6371.0 * asin(sqrt(CASE WHEN pow(sin((s.station_lat - p.lat) * (pi() / 180.0) / 2), 2) + cos(p.lat * (pi() / 180.0)) * cos(s.station_lat * (pi() / 180.0)) * pow(sin((s.station_lon - p.lon) * (pi() / 180.0) / 2), 2) > 1 THEN 1.0 ELSE pow(sin((s.station_lat - p.lat) * (pi() / 180.0) / 2), 2) + cos(p.lat * (pi() / 180.0)) * cos(s.station_lat * (pi() / 180.0)) * pow(sin((s.station_lon - p.lon) * (pi() / 180.0) / 2), 2) END))) AS distance_km,
           row_number() OVER (PARTITION BY p.rid ORDER BY (2 * 6371.0 * asin(sqrt(CASE WHEN pow(sin((s.station_lat - p.lat) * (pi() / 180.0) / 2), 2) + cos(p.lat * (pi() / 180.0)) * cos(s.station_lat * (pi() / 180.0)) * pow(sin((s.station_lon - p.lon) * (pi() / 180.0) / 2), 2) > 1 THEN 1.0 ELSE pow(sin((s.station_lat - p.lat) * (pi() / 180.0) / 2), 2) + cos(p.lat * (pi() / 180.0)) * cos(s.station_lat * (pi() / 180.0)) * pow(sin((s.station_lon - p.lon) * (pi() / 180.0) / 2), 2) END))), s.prec) AS rn
    FROM (SELECT row_number() OVER () AS rid, * FROM (SELECT dr_no, area, lat, lon FROM incidents WHERE lat <> 0 AND lon <> 0) AS x) AS p
    JOIN (SELECT * FROM stations WHERE station_lat IS NOT NULL AND station_lon IS NOT NULL) AS s ON TRUE
) AS n WHERE rn = 1
) AS n
