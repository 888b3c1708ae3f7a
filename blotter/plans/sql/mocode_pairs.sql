WITH r AS (SELECT row_number() OVER () AS rid, mocodes FROM incidents WHERE mocodes IS NOT NULL),
     c AS (SELECT DISTINCT rid, unnest(string_split_regex(trim(mocodes), '\s+')) AS mocode FROM r),
     p AS (SELECT a.mocode AS mocode_a, b.mocode AS mocode_b, count(*) AS row_count
           FROM c AS a JOIN c AS b ON a.rid = b.rid AND a.mocode < b.mocode
           WHERE a.mocode <> '' AND b.mocode <> '' GROUP BY 1, 2)
SELECT * FROM (SELECT mocode_a, mocode_b, row_count,
                      CAST(rank() OVER (ORDER BY row_count DESC) AS INTEGER) AS rank FROM p) AS x
WHERE rank <= 100
