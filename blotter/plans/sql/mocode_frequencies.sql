WITH r AS (SELECT row_number() OVER () AS rid, mocodes FROM incidents WHERE mocodes IS NOT NULL),
     c AS (SELECT DISTINCT rid, unnest(string_split_regex(trim(mocodes), '\s+')) AS mocode FROM r)
SELECT mocode, count(*) AS incident_count, count(*) / (SELECT count(*) FROM r) AS share
FROM c WHERE mocode <> '' GROUP BY 1
