-- Both extracts appended, with the typed fields converted; bad text becomes NULL.
SELECT
    dr_no,
    CASE WHEN regexp_full_match(date_rptd, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)')
         THEN CAST(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') AS DATE) END AS date_rptd,
    CASE WHEN regexp_full_match(date_occ, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)')
         THEN CAST(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') AS DATE) END AS date_occ,
    CASE WHEN regexp_full_match(time_occ, '\s*-?\d+\s*')
         THEN TRY_CAST(regexp_extract(time_occ, '-?\d+') AS INTEGER) END AS time_occ,
    CASE WHEN regexp_full_match(area, '\s*-?\d+\s*')
         THEN TRY_CAST(regexp_extract(area, '-?\d+') AS INTEGER) END AS area,
    area_name, rpt_dist_no, crm_cd, crm_cd_desc, mocodes,
    CASE WHEN regexp_full_match(vict_age, '\s*-?\d+\s*')
         THEN TRY_CAST(regexp_extract(vict_age, '-?\d+') AS INTEGER) END AS vict_age,
    vict_sex, vict_descent, premis_cd, premis_desc, weapon_used_cd, weapon_desc,
    status, status_desc, location, cross_street,
    CASE WHEN regexp_full_match(lat, '\s*[-+]?(\d+(\.\d*)?|\.\d+)\s*')
         THEN TRY_CAST(regexp_extract(lat, '[-+]?(\d+(\.\d*)?|\.\d+)') AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(lon, '\s*[-+]?(\d+(\.\d*)?|\.\d+)\s*')
         THEN TRY_CAST(regexp_extract(lon, '[-+]?(\d+(\.\d*)?|\.\d+)') AS DOUBLE) END AS lon
FROM (SELECT * FROM reports_archive UNION ALL BY NAME SELECT * FROM reports_current) AS raw
