WITH b AS (SELECT CASE WHEN vict_age BETWEEN 1 AND 17 THEN '1-17' WHEN vict_age BETWEEN 18 AND 24 THEN '18-24'
                       WHEN vict_age BETWEEN 25 AND 34 THEN '25-34' WHEN vict_age BETWEEN 35 AND 44 THEN '35-44'
                       WHEN vict_age BETWEEN 45 AND 54 THEN '45-54' WHEN vict_age BETWEEN 55 AND 64 THEN '55-64'
                       WHEN vict_age BETWEEN 65 AND 120 THEN '65+' END AS age_band
           FROM incidents),
     c AS (SELECT age_band, count(*) AS victim_count FROM b WHERE age_band IS NOT NULL GROUP BY 1)
SELECT age_band, victim_count, victim_count / sum(victim_count) OVER () AS share FROM c
