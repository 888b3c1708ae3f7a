WITH d AS (SELECT date_rptd, date_rptd - date_occ AS delay FROM incidents
           WHERE date_rptd IS NOT NULL AND date_occ IS NOT NULL)
SELECT CAST(year(date_rptd) AS INTEGER) AS year, count(*) AS incidents, avg(delay) AS mean_delay,
       CAST(max(delay) AS INTEGER) AS max_delay, count(*) FILTER (WHERE delay < 0) AS negative_count,
       count(*) FILTER (WHERE delay > 30) AS over_30_count
FROM d GROUP BY 1
