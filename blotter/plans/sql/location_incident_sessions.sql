WITH r AS (SELECT upper(trim(regexp_replace(location, '\s+', ' ', 'g'))) AS address, date_occ, count(*) AS n
           FROM incidents WHERE date_occ IS NOT NULL GROUP BY 1, 2),
     g AS (SELECT *, CASE WHEN lag(date_occ) OVER w IS NULL OR date_occ - lag(date_occ) OVER w > 1 THEN 1 ELSE 0 END AS s
           FROM r WINDOW w AS (PARTITION BY address ORDER BY date_occ)),
     k AS (SELECT *, sum(s) OVER (PARTITION BY address ORDER BY date_occ) AS sid FROM g)
SELECT address, min(date_occ) AS session_start, max(date_occ) AS session_end, CAST(sum(n) AS BIGINT) AS incident_count
FROM k GROUP BY address, sid HAVING sum(n) >= 3
