SELECT area, CAST(time_occ // 100 AS INTEGER) AS hour, count(*) AS crime_count
FROM incidents WHERE time_occ >= 0 AND time_occ // 100 <= 23 AND time_occ % 100 <= 59 GROUP BY 1, 2
