SELECT year, month, crime_total, rank FROM (
    SELECT year, month, crime_total,
           CAST(rank() OVER (PARTITION BY year ORDER BY crime_total DESC) AS INTEGER) AS rank
    FROM (SELECT CAST(year(date_rptd) AS INTEGER) AS year, CAST(month(date_rptd) AS INTEGER) AS month,
                 count(*) AS crime_total
          FROM incidents WHERE date_rptd IS NOT NULL GROUP BY 1, 2) AS c
) AS r WHERE rank <= 3
