SELECT * FROM (
    SELECT address, crime_count, CAST(rank() OVER (ORDER BY crime_count DESC) AS INTEGER) AS rank
    FROM (SELECT upper(trim(regexp_replace(location, '\s+', ' ', 'g'))) AS address, count(*) AS crime_count
          FROM incidents GROUP BY 1) AS c
) AS r WHERE rank <= 20
