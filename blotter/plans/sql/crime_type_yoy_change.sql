WITH c AS (SELECT crm_cd, CAST(year(date_rptd) AS INTEGER) AS year, count(*) AS crime_count
           FROM incidents WHERE date_rptd IS NOT NULL GROUP BY 1, 2)
SELECT c.crm_cd, c.year, c.crime_count, p.crime_count AS prev_count,
       100.0 * (c.crime_count - p.crime_count) / p.crime_count AS pct_change
FROM c LEFT JOIN c AS p ON p.crm_cd = c.crm_cd AND p.year = c.year - 1
