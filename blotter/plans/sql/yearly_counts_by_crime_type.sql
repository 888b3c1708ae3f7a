SELECT crm_cd, CAST(year(date_occ) AS INTEGER) AS year, count(*) AS crime_count
FROM incidents WHERE date_occ IS NOT NULL GROUP BY 1, 2
