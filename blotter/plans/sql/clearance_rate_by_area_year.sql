SELECT area, CAST(year(date_rptd) AS INTEGER) AS year, count(*) AS incidents,
       count(*) FILTER (WHERE status IN ('AA', 'JA')) AS arrests,
       count(*) FILTER (WHERE status IN ('AA', 'JA')) / count(*) AS arrest_rate
FROM incidents WHERE date_rptd IS NOT NULL GROUP BY 1, 2
