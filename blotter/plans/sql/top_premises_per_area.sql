SELECT * FROM (
    SELECT area, premis_desc, crime_count,
           CAST(rank() OVER (PARTITION BY area ORDER BY crime_count DESC) AS INTEGER) AS rank
    FROM (SELECT area, premis_desc, count(*) AS crime_count FROM incidents
          WHERE premis_desc IS NOT NULL GROUP BY 1, 2) AS c
) AS r WHERE rank <= 3
