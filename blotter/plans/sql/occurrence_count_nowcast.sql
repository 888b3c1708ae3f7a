WITH r AS (SELECT crm_cd, year(date_occ) * 12 + month(date_occ) - 1 AS m,
                  year(date_rptd) * 12 + month(date_rptd) - 1 - year(date_occ) * 12 - month(date_occ) + 1 AS lag
           FROM incidents WHERE date_occ >= DATE '2010-01-01' AND date_rptd <= DATE '2023-12-31'),
     k AS (SELECT crm_cd, m, lag, count(*) AS n, 2023 * 12 + 11 - m AS age FROM r WHERE lag >= 0 GROUP BY ALL),
     g AS (SELECT crm_cd, d, CASE WHEN sum(CASE WHEN lag < d THEN n ELSE 0 END) = 0 THEN 1
                  ELSE sum(n) / sum(CASE WHEN lag < d THEN n ELSE 0 END) END AS growth
           FROM k JOIN range(1, 168) AS t(d) ON lag <= d AND d <= age GROUP BY ALL),
     c AS (SELECT crm_cd, m, age, sum(n) AS incidents FROM k GROUP BY ALL)
SELECT c.crm_cd, CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month, incidents,
       incidents * coalesce(product(growth), 1) AS expected_incidents
FROM c LEFT JOIN g ON g.crm_cd = c.crm_cd AND d > age GROUP BY c.crm_cd, m, incidents
