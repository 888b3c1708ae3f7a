SELECT c.year, 'richest' AS side, c.vict_descent, l.label AS descent, count(*) AS victim_count
FROM (
SELECT CAST(year(i.date_rptd) AS INTEGER) AS year, i.vict_descent, g.zip_code, m.median_income
FROM incidents AS i
JOIN geocodes_parsed AS g ON g.g_lat = i.lat AND g.g_lon = i.lon
JOIN income_parsed AS m ON m.zip_code = g.zip_code
WHERE i.date_rptd IS NOT NULL AND i.vict_descent IS NOT NULL AND i.vict_descent <> 'X' 
) AS c
JOIN (SELECT * FROM (
SELECT year, side, rank, zip_code, median_income FROM (
    SELECT year, 'richest' AS side, zip_code, max(median_income) AS median_income,
           CAST(row_number() OVER (PARTITION BY year ORDER BY max(median_income) DESC, zip_code) AS INTEGER) AS rank
    FROM (
SELECT CAST(year(i.date_rptd) AS INTEGER) AS year, i.vict_descent, g.zip_code, m.median_income
FROM incidents AS i
JOIN geocodes_parsed AS g ON g.g_lat = i.lat AND g.g_lon = i.lon
JOIN income_parsed AS m ON m.zip_code = g.zip_code
WHERE i.date_rptd IS NOT NULL AND i.vict_descent IS NOT NULL AND i.vict_descent <> 'X' 
) AS c WHERE median_income IS NOT NULL GROUP BY year, zip_code
    UNION ALL
    SELECT year, 'poorest' AS side, zip_code, min(median_income) AS median_income,
           CAST(row_number() OVER (PARTITION BY year ORDER BY min(median_income), zip_code) AS INTEGER) AS rank
    FROM (
SELECT CAST(year(i.date_rptd) AS INTEGER) AS year, i.vict_descent, g.zip_code, m.median_income
FROM incidents AS i
JOIN geocodes_parsed AS g ON g.g_lat = i.lat AND g.g_lon = i.lon
JOIN income_parsed AS m ON m.zip_code = g.zip_code
WHERE i.date_rptd IS NOT NULL AND i.vict_descent IS NOT NULL AND i.vict_descent <> 'X' 
) AS c WHERE median_income IS NOT NULL GROUP BY year, zip_code
) AS x WHERE rank <= 3
) AS z0 WHERE side = 'richest') AS z ON z.zip_code = c.zip_code AND z.year = c.year
LEFT JOIN descent_labels AS l ON l.code = c.vict_descent
GROUP BY c.year, c.vict_descent, l.label

UNION ALL

SELECT c.year, 'poorest' AS side, c.vict_descent, l.label AS descent, count(*) AS victim_count
FROM (
SELECT CAST(year(i.date_rptd) AS INTEGER) AS year, i.vict_descent, g.zip_code, m.median_income
FROM incidents AS i
JOIN geocodes_parsed AS g ON g.g_lat = i.lat AND g.g_lon = i.lon
JOIN income_parsed AS m ON m.zip_code = g.zip_code
WHERE i.date_rptd IS NOT NULL AND i.vict_descent IS NOT NULL AND i.vict_descent <> 'X' 
) AS c
JOIN (SELECT * FROM (
SELECT year, side, rank, zip_code, median_income FROM (
    SELECT year, 'richest' AS side, zip_code, max(median_income) AS median_income,
           CAST(row_number() OVER (PARTITION BY year ORDER BY max(median_income) DESC, zip_code) AS INTEGER) AS rank
    FROM (
SELECT CAST(year(i.date_rptd) AS INTEGER) AS year, i.vict_descent, g.zip_code, m.median_income
FROM incidents AS i
JOIN geocodes_parsed AS g ON g.g_lat = i.lat AND g.g_lon = i.lon
JOIN income_parsed AS m ON m.zip_code = g.zip_code
WHERE i.date_rptd IS NOT NULL AND i.vict_descent IS NOT NULL AND i.vict_descent <> 'X' 
) AS c WHERE median_income IS NOT NULL GROUP BY year, zip_code
    UNION ALL
    SELECT year, 'poorest' AS side, zip_code, min(median_income) AS median_income,
           CAST(row_number() OVER (PARTITION BY year ORDER BY min(median_income), zip_code) AS INTEGER) AS rank
    FROM (
SELECT CAST(year(i.date_rptd) AS INTEGER) AS year, i.vict_descent, g.zip_code, m.median_income
FROM incidents AS i
JOIN geocodes_parsed AS g ON g.g_lat = i.lat AND g.g_lon = i.lon
JOIN income_parsed AS m ON m.zip_code = g.zip_code
WHERE i.date_rptd IS NOT NULL AND i.vict_descent IS NOT NULL AND i.vict_descent <> 'X' 
) AS c WHERE median_income IS NOT NULL GROUP BY year, zip_code
) AS x WHERE rank <= 3
) AS z0 WHERE side = 'poorest') AS z ON z.zip_code = c.zip_code AND z.year = c.year
LEFT JOIN descent_labels AS l ON l.code = c.vict_descent
GROUP BY c.year, c.vict_descent, l.label
