WITH d AS (SELECT year(date_rptd) AS year, area,
                  CASE WHEN vict_age BETWEEN 1 AND 17 THEN '1-17' WHEN vict_age BETWEEN 18 AND 24 THEN '18-24'
                       WHEN vict_age BETWEEN 25 AND 34 THEN '25-34' WHEN vict_age BETWEEN 35 AND 44 THEN '35-44'
                       WHEN vict_age BETWEEN 45 AND 54 THEN '45-54' WHEN vict_age BETWEEN 55 AND 64 THEN '55-64'
                       WHEN vict_age BETWEEN 65 AND 120 THEN '65+' END AS age_band,
                  vict_sex, vict_descent, crm_cd, dr_no
           FROM incidents WHERE date_rptd IS NOT NULL),
     s0 AS (SELECT year, area, age_band, vict_sex, vict_descent, count(DISTINCT dr_no) AS n FROM d GROUP BY ALL),
     r0 AS (SELECT d.*, n FROM d JOIN s0 ON d.year = s0.year AND d.area IS NOT DISTINCT FROM s0.area
            AND d.age_band IS NOT DISTINCT FROM s0.age_band AND d.vict_sex IS NOT DISTINCT FROM s0.vict_sex
            AND d.vict_descent IS NOT DISTINCT FROM s0.vict_descent),
     d1 AS (SELECT * EXCLUDE (n) FROM r0 WHERE n < 5),
     s1 AS (SELECT year, area, age_band, vict_sex, count(DISTINCT dr_no) AS n FROM d1 GROUP BY ALL),
     r1 AS (SELECT d1.*, n FROM d1 JOIN s1 ON d1.year = s1.year AND d1.area IS NOT DISTINCT FROM s1.area
            AND d1.age_band IS NOT DISTINCT FROM s1.age_band AND d1.vict_sex IS NOT DISTINCT FROM s1.vict_sex),
     d2 AS (SELECT * EXCLUDE (n) FROM r1 WHERE n < 5),
     s2 AS (SELECT year, area, age_band, count(DISTINCT dr_no) AS n FROM d2 GROUP BY ALL),
     r2 AS (SELECT d2.*, n FROM d2 JOIN s2 ON d2.year = s2.year AND d2.area IS NOT DISTINCT FROM s2.area
            AND d2.age_band IS NOT DISTINCT FROM s2.age_band),
     d3 AS (SELECT * EXCLUDE (n) FROM r2 WHERE n < 5),
     s3 AS (SELECT year, area, count(DISTINCT dr_no) AS n FROM d3 GROUP BY ALL),
     r3 AS (SELECT d3.*, n FROM d3 JOIN s3 ON d3.year = s3.year AND d3.area IS NOT DISTINCT FROM s3.area)
SELECT year, area, age_band, vict_sex, vict_descent, 0 AS hidden_columns, crm_cd FROM r0 WHERE n >= 5
UNION ALL SELECT year, area, age_band, vict_sex, '*', 1, crm_cd FROM r1 WHERE n >= 5
UNION ALL SELECT year, area, age_band, '*', '*', 2, crm_cd FROM r2 WHERE n >= 5
UNION ALL SELECT year, area, '*', '*', '*', 3, crm_cd FROM r3 WHERE n >= 5
