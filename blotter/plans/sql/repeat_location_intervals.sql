WITH r AS (SELECT lat, lon, date_occ FROM incidents
           WHERE lat <> 0 AND lon <> 0 AND date_occ IS NOT NULL),
     g AS (SELECT lat, lon, date_occ - lag(date_occ) OVER (PARTITION BY lat, lon ORDER BY date_occ) AS gap FROM r)
SELECT lat, lon, count(*) AS incident_count, avg(gap) AS mean_gap_days, CAST(min(gap) AS INTEGER) AS min_gap_days
FROM g GROUP BY 1, 2
