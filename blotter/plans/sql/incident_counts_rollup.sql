WITH r AS (SELECT area, CAST(year(date_rptd) AS INTEGER) AS year, crm_cd FROM incidents WHERE date_rptd IS NOT NULL)
SELECT 0 AS level, area, year, crm_cd, count(*) AS crime_count FROM r GROUP BY area, year, crm_cd
UNION ALL
SELECT 1, area, year, NULL, count(*) FROM r GROUP BY area, year
UNION ALL
SELECT 2, area, NULL, NULL, count(*) FROM r GROUP BY area
UNION ALL
SELECT 3, NULL, NULL, NULL, count(*) FROM r
