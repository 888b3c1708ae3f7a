SELECT dr_no, status, count(*) AS copies
FROM (SELECT * FROM reports_archive UNION ALL BY NAME SELECT * FROM reports_current) AS raw
GROUP BY dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, weapon_used_cd, weapon_desc, status, status_desc, location, cross_street, lat, lon
HAVING count(*) >= 2
