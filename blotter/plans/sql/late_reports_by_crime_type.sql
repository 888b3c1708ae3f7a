WITH d AS (SELECT crm_cd, date_rptd - date_occ AS delay FROM incidents
           WHERE date_rptd IS NOT NULL AND date_occ IS NOT NULL)
SELECT crm_cd, count(*) AS incidents, count(*) FILTER (WHERE delay > 30) AS late_count,
       count(*) FILTER (WHERE delay > 30) / count(*) AS late_share
FROM d GROUP BY 1
