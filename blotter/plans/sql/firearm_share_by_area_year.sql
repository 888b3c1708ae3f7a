SELECT area, CAST(year(date_occ) AS INTEGER) AS year, count(*) AS incidents,
       count(*) FILTER (WHERE weapon_used_cd LIKE '1__') AS firearm_count,
       count(*) FILTER (WHERE weapon_used_cd LIKE '1__') / count(*) AS firearm_share
FROM incidents WHERE date_occ IS NOT NULL GROUP BY 1, 2
