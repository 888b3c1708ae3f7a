WITH u AS (SELECT row_number() OVER () AS rid, dr_no, lat, lon FROM incidents AS i
           WHERE lat <> 0 AND lon <> 0
             AND NOT EXISTS (SELECT 1 FROM geocodes_parsed AS g WHERE g.g_lat = i.lat AND g.g_lon = i.lon)),
     d AS (SELECT u.rid, u.dr_no, u.lat, u.lon, g.zip_code,
                  (2 * 6371.0 * asin(sqrt(CASE WHEN pow(sin((g.g_lat - u.lat) * (pi() / 180.0) / 2), 2) + cos(u.lat * (pi() / 180.0)) * cos(g.g_lat * (pi() / 180.0)) * pow(sin((g.g_lon - u.lon) * (pi() / 180.0) / 2), 2) > 1 THEN 1.0 ELSE pow(sin((g.g_lat - u.lat) * (pi() / 180.0) / 2), 2) + cos(u.lat * (pi() / 180.0)) * cos(g.g_lat * (pi() / 180.0)) * pow(sin((g.g_lon - u.lon) * (pi() / 180.0) / 2), 2) END))) AS distance_km
           FROM u JOIN geocodes_parsed AS g ON g.zip_code IS NOT NULL)
SELECT dr_no, lat, lon, zip_code, distance_km FROM (
    SELECT *, row_number() OVER (PARTITION BY rid ORDER BY distance_km, zip_code) AS rn FROM d
) AS x WHERE rn = 1
