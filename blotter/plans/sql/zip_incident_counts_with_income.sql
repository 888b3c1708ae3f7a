WITH c AS (SELECT zip_code, CAST(year(date_rptd) AS INTEGER) AS year, count(*) AS incident_count
           FROM (SELECT i.*, g.zip_code FROM incidents AS i JOIN geocodes_parsed AS g ON g.g_lat = i.lat AND g.g_lon = i.lon) AS z WHERE zip_code IS NOT NULL AND date_rptd IS NOT NULL GROUP BY 1, 2),
     m AS (SELECT zip_code, max(median_income) AS median_income FROM income_parsed GROUP BY 1)
SELECT c.zip_code, c.year, c.incident_count, m.median_income FROM c LEFT JOIN m ON m.zip_code = c.zip_code
