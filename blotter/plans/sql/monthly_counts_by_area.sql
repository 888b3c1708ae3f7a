SELECT area, CAST(year(date_rptd) AS INTEGER) AS year, CAST(month(date_rptd) AS INTEGER) AS month, count(*) AS crime_count
FROM incidents WHERE date_rptd IS NOT NULL GROUP BY 1, 2, 3
