SELECT CAST(year(date_rptd) AS INTEGER) AS year, dr_no, date_rptd, date_occ, time_occ, area, crm_cd, premis_desc,
       weapon_used_cd, vict_descent, status, lat, lon
FROM incidents
