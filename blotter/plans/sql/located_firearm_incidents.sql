SELECT lat, lon, date_occ, area, weapon_used_cd FROM (SELECT * FROM incidents WHERE weapon_used_cd LIKE '1__' AND lat <> 0 AND lon <> 0) AS f
