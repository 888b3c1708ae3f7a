WITH d AS (SELECT area, date_rptd AS day, count(*) AS n FROM incidents WHERE date_rptd IS NOT NULL GROUP BY 1, 2),
     s AS (SELECT area, min(day) AS first, max(day) AS last FROM d GROUP BY 1),
     g AS (SELECT area, first, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM s),
     f AS (SELECT g.area, g.day, g.first, coalesce(d.n, 0) AS crime_count
           FROM g LEFT JOIN d ON d.area = g.area AND d.day = g.day),
     w AS (SELECT *, coalesce(sum(crime_count) OVER (PARTITION BY area ORDER BY day
                                                     ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING), 0) / 28.0 AS trailing_mean
           FROM f)
SELECT area, day, CAST(crime_count AS BIGINT) AS crime_count, trailing_mean FROM w
WHERE day - first >= 28 AND crime_count >= 10 AND crime_count >= 3 * trailing_mean
