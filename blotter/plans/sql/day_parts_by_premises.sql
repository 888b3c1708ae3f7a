WITH c AS (SELECT premis_desc, part_of_day, count(*) AS crime_count
           FROM incident_parts WHERE premis_desc IS NOT NULL GROUP BY 1, 2)
SELECT premis_desc, part_of_day, crime_count,
       CAST(dense_rank() OVER (PARTITION BY premis_desc ORDER BY crime_count DESC) AS INTEGER) AS rank
FROM c
