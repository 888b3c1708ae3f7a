SELECT c.column_name, c.data_type, (SELECT count(*) FROM incidents) AS row_count
FROM (VALUES
    ('dr_no', 'bigint'), ('date_rptd', 'date'), ('date_occ', 'date'), ('time_occ', 'int'), ('area', 'int'),
    ('area_name', 'string'), ('rpt_dist_no', 'string'), ('crm_cd', 'string'), ('crm_cd_desc', 'string'),
    ('mocodes', 'string'), ('vict_age', 'int'), ('vict_sex', 'string'), ('vict_descent', 'string'),
    ('premis_cd', 'string'), ('premis_desc', 'string'), ('weapon_used_cd', 'string'), ('weapon_desc', 'string'),
    ('status', 'string'), ('status_desc', 'string'), ('location', 'string'), ('cross_street', 'string'),
    ('lat', 'double'), ('lon', 'double')
) AS c(column_name, data_type)
