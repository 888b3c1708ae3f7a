WITH c AS (SELECT CAST(floor(lat * 100) AS BIGINT) AS cell_lat, CAST(floor(lon * 100) AS BIGINT) AS cell_lon,
                  count(*) AS crime_count
           FROM incidents WHERE lat <> 0 AND lon <> 0 GROUP BY 1, 2)
SELECT * FROM (SELECT *, CAST(rank() OVER (ORDER BY crime_count DESC) AS INTEGER) AS rank FROM c) AS r WHERE rank <= 50
