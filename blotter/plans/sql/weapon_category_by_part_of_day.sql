SELECT CASE WHEN weapon_used_cd IS NULL THEN 'none'
            WHEN left(regexp_replace(weapon_used_cd, '^\s+', ''), 1) = '1' THEN 'firearm'
            WHEN left(regexp_replace(weapon_used_cd, '^\s+', ''), 1) = '2' THEN 'blade'
            WHEN left(regexp_replace(weapon_used_cd, '^\s+', ''), 1) = '3' THEN 'blunt'
            WHEN left(regexp_replace(weapon_used_cd, '^\s+', ''), 1) = '4' THEN 'bodily_force'
            ELSE 'other' END AS weapon_category,
       part_of_day, count(*) AS crime_count
FROM incident_parts GROUP BY 1, 2
