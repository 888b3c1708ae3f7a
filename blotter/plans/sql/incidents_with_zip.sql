SELECT i.dr_no, i.date_rptd, i.lat, i.lon, g.zip_code
FROM incidents AS i LEFT JOIN geocodes_parsed AS g ON g.g_lat = i.lat AND g.g_lon = i.lon
