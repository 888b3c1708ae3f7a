SELECT CAST(isodow(date_occ) AS INTEGER) AS weekday, CAST(time_occ // 100 AS INTEGER) AS hour, count(*) AS crime_count
FROM incidents
WHERE date_occ IS NOT NULL AND time_occ >= 0 AND time_occ // 100 <= 23 AND time_occ % 100 <= 59
GROUP BY 1, 2
