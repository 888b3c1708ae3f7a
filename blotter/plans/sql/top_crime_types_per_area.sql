SELECT * FROM (
    SELECT area, crm_cd, crime_count, CAST(rank() OVER (PARTITION BY area ORDER BY crime_count DESC) AS INTEGER) AS rank
    FROM (SELECT area, crm_cd, count(*) AS crime_count FROM incidents GROUP BY 1, 2) AS c
) AS r WHERE rank <= 5
