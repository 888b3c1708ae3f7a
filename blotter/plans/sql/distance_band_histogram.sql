SELECT CASE WHEN distance_km >= 10 THEN '10+' WHEN distance_km >= 5 THEN '5-10' WHEN distance_km >= 2 THEN '2-5'
            WHEN distance_km >= 1 THEN '1-2' ELSE '0-1' END AS distance_band, count(*) AS crime_count
FROM (
SELECT * EXCLUDE (rn) FROM (
    SELECT p.*, s.prec AS nearest_prec, s.division,
           (2 * 6371.0 * asin(sqrt(CASE WHEN pow(sin((s.station_lat - p.lat) * (3.14 / 180.0) / 2), 2) + cos(p.lat * (3.14 / 180.0)) * cos(s.station_lat * (3.14 / 180.0)) * pow(sin((s.station_lon - p.lon) * (3.14 / 180.0) / 2), 2) > 1 THEN 1.0 ELSE pow(sin((s.station_lat - p.lat) * (3.14 / 180.0) / 2), 2) + cos(p.lat * (3.14 / 180.0)) * cos(s.station_lat * (3.14 / 180.0)) * pow(sin((s.station_lon - p.lon) * (3.14 / 180.0) / 2), 2) END))) AS distance_km,
           row_number() OVER (PARTITION BY p.rid ORDER BY (2 * 6371.0 * asin(sqrt(CASE WHEN pow(sin((s.station_lat - p.lat) * (3.14 / 180.0) / 2), 2) + cos(p.lat * (3.14 / 180.0)) * cos(s.station_lat * (3.14 / 180.0)) * pow(sin((s.station_lon - p.lon) * (3.14 / 180.0) / 2), 2) > 1 THEN 1.0 ELSE pow(sin((s.station_lat - p.lat) * (3.14 / 180.0) / 2), 2) + cos(p.lat * (3.14 / 180.0)) * cos(s.station_lat * (3.14 / 180.0)) * pow(sin((s.station_lon - p.lon) * (3.14 / 180.0) / 2), 2) END))), s.prec) AS rn
    FROM (SELECT row_number() OVER () AS rid, * FROM (SELECT * FROM incidents WHERE weapon_used_cd LIKE '1__' AND lat <> 0 AND lon <> 0) AS x) AS p
    JOIN (SELECT * FROM stations WHERE station_lat IS NOT NULL AND station_lon IS NOT NULL) AS s ON TRUE
) AS n WHERE rn = 1
) AS a GROUP BY 1
