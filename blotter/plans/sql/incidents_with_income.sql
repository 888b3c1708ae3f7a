SELECT z.dr_no, z.date_rptd, z.zip_code, m.median_income
FROM (SELECT i.*, g.zip_code FROM incidents AS i JOIN geocodes_parsed AS g ON g.g_lat = i.lat AND g.g_lon = i.lon) AS z JOIN income_parsed AS m ON m.zip_code = z.zip_code
WHERE z.zip_code IS NOT NULL
