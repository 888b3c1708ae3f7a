WITH c AS (SELECT CAST(year(date_rptd) AS INTEGER) AS year, part_of_day, count(*) AS crime_count
           FROM incident_parts WHERE premis_desc = 'STREET' AND date_rptd IS NOT NULL GROUP BY 1, 2)
SELECT year, part_of_day, crime_count,
       CAST(dense_rank() OVER (PARTITION BY year ORDER BY crime_count DESC) AS INTEGER) AS rank
FROM c
