SELECT area, year, month, crime_total, rank FROM (
    SELECT area, year, month, crime_total,
           CAST(row_number() OVER (PARTITION BY area, year ORDER BY crime_total DESC, month) AS INTEGER) AS rank
    FROM (SELECT area, CAST(year(date_rptd) AS INTEGER) AS year, CAST(month(date_rptd) AS INTEGER) AS month,
                 count(*) AS crime_total
          FROM incidents WHERE date_rptd IS NOT NULL GROUP BY 1, 2, 3) AS c
) AS r WHERE rank <= 3
