WITH s AS (SELECT area, area_name, count(*) AS n FROM incidents GROUP BY 1, 2),
     v AS (SELECT area, count(area_name) AS variant_count, list_sort(list(area_name) FILTER (WHERE area_name IS NOT NULL)) AS names
           FROM s GROUP BY 1),
     c AS (SELECT area, upper(trim(area_name)) AS canonical, sum(n) AS n FROM s GROUP BY 1, 2),
     b AS (SELECT area, canonical,
                  row_number() OVER (PARTITION BY area ORDER BY n DESC, canonical ASC NULLS FIRST) AS rn FROM c)
SELECT v.area, v.variant_count, v.names, b.canonical FROM v LEFT JOIN b ON b.area = v.area AND b.rn = 1
