WITH zi AS (SELECT zip_code, max(median_income) AS income FROM income_parsed
            WHERE median_income IS NOT NULL GROUP BY 1),
     nq AS (SELECT zip_code, row_number() OVER (ORDER BY income, zip_code) AS i, count(*) OVER () AS n FROM zi),
     q AS (SELECT zip_code, CAST(floor((i - 1) * 5 / n) + 1 AS INTEGER) AS quintile FROM nq),
     v AS (SELECT q.quintile, z.vict_descent, count(*) AS victim_count
           FROM (SELECT i.*, g.zip_code FROM incidents AS i JOIN geocodes_parsed AS g ON g.g_lat = i.lat AND g.g_lon = i.lon) AS z JOIN q ON q.zip_code = z.zip_code
           WHERE z.vict_descent IS NOT NULL AND z.vict_descent <> 'X' GROUP BY 1, 2)
SELECT quintile, vict_descent, victim_count, victim_count / sum(victim_count) OVER (PARTITION BY quintile) AS share FROM v
