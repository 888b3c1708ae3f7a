WITH r AS (SELECT row_number() OVER () AS rid, crm_cd, mocodes FROM reports_coded WHERE mocodes IS NOT NULL),
     c AS (SELECT DISTINCT rid, crm_cd, unnest(string_split_regex(mocodes, '\s+')) AS mocode FROM r),
     n AS (SELECT crm_cd, mocode, count(*) AS row_count FROM c WHERE mocode <> '' GROUP BY ALL),
     t AS (SELECT crm_cd, count(*) AS inside, (SELECT count(*) FROM r) - count(*) AS outside FROM r GROUP BY 1),
     s AS (SELECT crm_cd, mocode, row_count, row_count / inside AS share_inside,
                  CASE WHEN outside = 0 THEN 0 ELSE (sum(row_count) OVER (PARTITION BY mocode) - row_count) / outside END AS share_outside
           FROM n JOIN t USING (crm_cd)),
     e AS (SELECT *, share_inside - share_outside AS excess FROM s)
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY crm_cd ORDER BY excess DESC) AS INTEGER) AS rank FROM e)
WHERE rank <= 10 AND excess > 0
