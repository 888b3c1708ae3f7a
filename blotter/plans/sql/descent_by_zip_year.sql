SELECT zip_code, CAST(year(date_rptd) AS INTEGER) AS year, vict_descent, count(*) AS victim_count
FROM (SELECT i.*, g.zip_code FROM incidents AS i JOIN geocodes_parsed AS g ON g.g_lat = i.lat AND g.g_lon = i.lon) AS z
WHERE zip_code IS NOT NULL AND date_rptd IS NOT NULL AND vict_descent IS NOT NULL AND vict_descent <> 'X'
GROUP BY 1, 2, 3
