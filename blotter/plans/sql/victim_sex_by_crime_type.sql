SELECT crm_cd, vict_sex, count(*) AS victim_count
FROM incidents WHERE vict_age IS NULL OR vict_age <> 0 GROUP BY 1, 2
