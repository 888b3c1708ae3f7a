WITH i AS (SELECT zip_code, max(median_income) AS income FROM income_parsed GROUP BY 1 HAVING income IS NOT NULL),
     r AS (SELECT zip_code, crm_cd, income FROM incidents JOIN geocodes_parsed ON lat = g_lat AND lon = g_lon JOIN i USING (zip_code)),
     z AS (SELECT zip_code, income, count(*) AS every FROM r GROUP BY ALL),
     c AS (SELECT crm_cd, count(*) AS incidents FROM r GROUP BY 1),
     s AS (SELECT z.zip_code, income, c.crm_cd, c.incidents, coalesce(n, 0) / every AS share
           FROM z CROSS JOIN c LEFT JOIN (SELECT zip_code, crm_cd, count(*) AS n FROM r GROUP BY ALL) AS k
                ON k.zip_code = z.zip_code AND k.crm_cd = c.crm_cd),
     p AS (SELECT *, rank() OVER (PARTITION BY crm_cd ORDER BY income) + (count(*) OVER (PARTITION BY crm_cd, income) - 1) / 2 AS x,
                  rank() OVER (PARTITION BY crm_cd ORDER BY share) + (count(*) OVER (PARTITION BY crm_cd, share) - 1) / 2 AS y FROM s)
SELECT crm_cd, incidents, CASE WHEN stddev_pop(x) > 0 AND stddev_pop(y) > 0 THEN corr(x, y) END AS income_correlation FROM p GROUP BY ALL
